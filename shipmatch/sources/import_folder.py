"""The landing directory for the carrier's export files.

Each run works from a listing: a snapshot of the files present when it started. Tasks read and later move
exactly those files, ignoring any that arrive in the meantime. Any file name is supported, including names that
Spark's file readers treat as hidden or as glob patterns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from shipmatch.operators.exports import EXPORT_SUFFIX, split_into_records
from shipmatch.sources import import_tasks
from shipmatch.sources.export_ranges import (
    RANGES_SCHEMA,
    read_ranges,
    plan_aligned_ranges,
    plan_whole_file_ranges,
)
from shipmatch.sources.folders import Folder
from shipmatch.sources.import_tasks import LISTING_SCHEMA

BYTES_PER_TASK = 32 * 2**20
FILES_PER_TASK = 128


class ImportFolder:
    """Lists, reads and archives the exports in one directory. Files over ``bytes_per_task`` are split into ranges."""

    def __init__(
        self, spark: SparkSession, path: str, bytes_per_task: int = BYTES_PER_TASK
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.bytes_per_task = bytes_per_task

    def listing(self) -> DataFrame:
        """List the top-level export files. ``landed_at`` is the file's modification time in UTC.

        Every action lists the directory again, so materialize the result before reusing it.
        """
        seed_df = self.spark.range(1, numPartitions=1)
        files_df = seed_df.mapInArrow(
            partial(import_tasks.list_files, self.folder.uri), LISTING_SCHEMA
        )
        return files_df.filter(col("source_file").endswith(EXPORT_SUFFIX))

    def raw_records(self, listing_df: DataFrame) -> DataFrame:
        """Read the raw records of the files in a materialized listing. The result is independent of how files are split."""
        file_size = col("size_bytes")
        num_tasks, max_file_size = listing_df.agg(
            F.sum(file_size / self.bytes_per_task + 1 / FILES_PER_TASK),
            F.max(file_size),
        ).first()
        num_tasks = int(num_tasks or 0) + 1
        uri = self.folder.uri
        is_large = file_size > self.bytes_per_task
        ranges_df = plan_whole_file_ranges(listing_df.filter(~is_large))
        if (max_file_size or 0) > self.bytes_per_task:
            ranges_df = ranges_df.union(
                plan_aligned_ranges(
                    listing_df.filter(is_large), uri, self.bytes_per_task, num_tasks
                )
            )

        repartitioned_df = ranges_df.repartition(num_tasks, "source_file", "start")
        contents_df = repartitioned_df.mapInArrow(
            partial(read_ranges, uri), f"{RANGES_SCHEMA}, content binary"
        ).dropna(subset="content")
        decoded_content = make_valid_utf8(col("content").cast("string")).alias(
            "content"
        )
        records_df = split_into_records(
            contents_df.select(
                "source_file", "landed_at", "start", "rows_before", decoded_content
            )
        )
        single_header_df = records_df.filter(
            (col("source_row") > 0) | (col("start") == 0)
        )
        return single_header_df.withColumn(
            "source_row", col("source_row") + col("rows_before")
        ).drop("start", "rows_before")

    def retire(self, listing_df: DataFrame, target: Folder) -> int:
        """Move each listed file to its ``destination`` subdirectory of ``target`` and return the number moved.

        Files that were already moved, or were overwritten since the listing, are skipped. The operation is
        therefore idempotent and safe under task retries.
        """
        repartitioned_df = listing_df.repartition(
            listing_df.count() // FILES_PER_TASK + 1, "source_file"
        )
        return repartitioned_df.mapInArrow(
            partial(import_tasks.move_files, self.folder.uri, target.uri), "name string"
        ).count()
