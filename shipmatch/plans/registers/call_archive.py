"""Compact the sender's logs into a date-partitioned archive, so downstream jobs avoid each run's small files."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, first, lit, struct

from shipmatch.operators.calls import CALL_COLUMN_MAPPINGS
from shipmatch.operators.joins import semi_join, anti_join, union_by_name
from shipmatch.scratch import materialize
from shipmatch.sources import import_tasks
from shipmatch.sources.call_logs import load_log
from shipmatch.sources.folders import STAGING_DIR, Folder
from shipmatch.sources.tables import column_names, empty_dataframe

LOG_TABLES = {"submit": "submit_responses", "status": "status_responses"}
CALL_DETAILS_SCHEMA = """
    called_at timestamp_ntz, run_id bigint, shop_key string, subject string, elapsed_ms int, http_status int,
    body string"""
CALLS_SCHEMA = f"call_kind string, call_id bigint, call_date date, {CALL_DETAILS_SCHEMA}, copies bigint"
# Each partition stores a manifest of its ingested files alongside its calls, so one rename commits both.
SOURCE_KEY = ("call_date", "file", "file_version")
STORED_CALLS_SCHEMA = f"{CALLS_SCHEMA}, file string, file_version string"
DAY_PARTITION_PREFIX = "call_date="


class CallArchive:
    """Deduplicated calls under ``days/call_date=<day>``. ``copies`` counts each call's occurrences in the logs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.days = Folder(spark, f"{path}/days")
        self.retired = Folder(spark, f"{path}/retired")

    def read(self) -> DataFrame:
        return (
            self._stored(self._day_names())
            .filter("file IS NULL")
            .select(column_names(CALLS_SCHEMA))
        )

    def fold(self, landing_dir: str) -> None:
        """Ingest the JSON files under ``landing_dir``, which has one directory per log, and move them to ``retired``.

        Only partitions with new rows are rewritten, each into as many files as its size requires. Each partition
        is replaced atomically, so a retry after an interruption adds only the rows that it is still missing.
        """
        source = Folder(self.spark, landing_dir)
        logs = [
            self._landed(source, call_kind, log_name)
            for call_kind, log_name in LOG_TABLES.items()
            if source.has(log_name)
        ]
        if not logs:
            return
        incoming_rows = union_by_name(*logs)
        source_files = materialize(incoming_rows.select(*SOURCE_KEY).distinct())
        ingested_files = materialize(
            semi_join(
                source_files,
                self._days_of(source_files).filter("file IS NOT NULL"),
                SOURCE_KEY,
            )
        )
        # Files can only have been ingested already if an earlier run was interrupted.
        new_rows = (
            incoming_rows
            if ingested_files.isEmpty()
            else anti_join(incoming_rows, ingested_files, SOURCE_KEY)
        )
        self._rewrite(
            union_by_name(
                new_rows,
                self._days_of(anti_join(source_files, ingested_files, SOURCE_KEY)),
            )
        )

        files = (
            source_files.select("file")
            .distinct()
            .repartition(self.spark.sparkContext.defaultParallelism, "file")
        )
        move_files = partial(
            import_tasks.move_all, source.uri, f"{self.retired.uri}/{uuid.uuid4().hex}"
        )
        files.mapInArrow(move_files, files.schema).count()

    def _landed(self, source: Folder, call_kind: str, log_name: str) -> DataFrame:
        entries = load_log(self.spark, f"{source.path}/{log_name}", log_name)
        calls = entries.withColumn(
            "file", concat(lit(f"{log_name}/"), "file")
        ).withColumnsRenamed(CALL_COLUMN_MAPPINGS[call_kind])
        call_date = col("called_at").cast("date")
        return calls.withColumns(
            {
                "call_kind": lit(call_kind),
                "call_date": call_date,
                "copies": lit(1).cast("long"),
            }
        )

    def _rewrite(self, df: DataFrame) -> None:
        """Deduplicate and stage the existing and new rows, verify the ``copies`` total, then publish the partitions."""
        calls = df.filter("copies IS NOT NULL").groupBy(
            "call_kind", "call_id", "call_date"
        )
        calls = calls.agg(
            first(struct(*column_names(CALL_DETAILS_SCHEMA))).alias("details"),
            F.sum("copies").alias("copies"),
        )
        archive_rows = union_by_name(
            calls.select("*", "details.*"),
            df.filter("file IS NOT NULL").select(*SOURCE_KEY).distinct(),
        )
        staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        writer = (
            archive_rows.select(column_names(STORED_CALLS_SCHEMA))
            .hint("rebalance", "call_date")
            .write.partitionBy("call_date")
        )
        writer.parquet(f"{self.days.path}/{staging_dir}")

        partitions = [
            name
            for name in self.days.names(staging_dir)
            if name.startswith(DAY_PARTITION_PREFIX)
        ]
        expected, written = (
            side.agg(F.sum("copies")).first()[0]
            for side in (df, self._stored(partitions, staging_dir))
        )
        if written != expected:
            raise OSError(
                f"{written} log rows were written to the archive instead of {expected}."
            )
        for name in partitions:
            self.days.publish(f"{staging_dir}/{name}", name)

    def _days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions for the call dates in ``df``."""
        partitions = (
            df.select(concat(lit(DAY_PARTITION_PREFIX), "call_date"))
            .distinct()
            .collect()
        )
        return self._stored(
            sorted({name for (name,) in partitions}.intersection(self._day_names()))
        )

    def _day_names(self) -> list[str]:
        self.days.finish_replacing()
        return [
            name for name in self.days.names() if name.startswith(DAY_PARTITION_PREFIX)
        ]

    def _stored(self, partitions: list[str], subdir: str = "") -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, STORED_CALLS_SCHEMA)
        base_path = f"{self.days.path}/{subdir}"
        return (
            self.spark.read.schema(STORED_CALLS_SCHEMA)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{name}" for name in partitions))
        )
