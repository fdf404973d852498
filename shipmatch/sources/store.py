"""Persistent Parquet tables, partitioned by the run that wrote the rows. Each table supports one writer at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shipmatch.operators.joins import anti_join, build_key_filter
from shipmatch.operators.selection import first_per_key
from shipmatch.sources.folders import Folder
from shipmatch.sources.tables import column_names, empty_dataframe

RUN_PARTITION_PREFIX = "run_id="
RUNS_BEFORE_COMPACTING = 8


class RunTable:
    """A table partitioned as ``<path>/run_id=<n>``. Writes are atomic, and a rerun overwrites only its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *, by_shop: bool = False
    ):
        self.spark = spark
        self.schema = schema
        self.columns = column_names(schema)
        self.by_shop = by_shop
        self.folder = Folder(spark, path)

    def run_ids(self) -> list[int]:
        self.folder.finish_replacing()
        return sorted(
            int(name.removeprefix(RUN_PARTITION_PREFIX))
            for name in self.folder.names()
            if name.startswith(RUN_PARTITION_PREFIX)
        )

    def next_run_id(self) -> int:
        return max(self.run_ids(), default=0) + 1

    def has(self, run_id: int) -> bool:
        self.folder.finish_replacing()
        return self.folder.has(f"{RUN_PARTITION_PREFIX}{run_id}")

    def write(self, df: DataFrame, run_id: int) -> None:
        df = df.select(*self.columns)
        # Rebalance so that a small shop gets one file and a large shop is spread over many tasks.
        writer = (
            df.hint("rebalance", "shop_key").write.partitionBy("shop_key")
            if self.by_shop
            else df.write
        )
        with self.folder.publishing(f"{RUN_PARTITION_PREFIX}{run_id}") as staging_path:
            writer.parquet(staging_path)

    def add(self, df: DataFrame) -> DataFrame:
        """Write the rows as the next run and return them read back from storage."""
        run_id = self.next_run_id()
        self.write(df, run_id)
        return self.read_run(run_id)

    def read(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given runs (all by default), including the ``run_id`` column."""
        run_ids = self.run_ids() if run_ids is None else run_ids
        schema = f"{self.schema}, run_id bigint"
        if not run_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(
            *(
                f"{self.folder.path}/{RUN_PARTITION_PREFIX}{run_id}"
                for run_id in run_ids
            )
        )
        # An empty partition value is read back as null. Shop keys are never null, so restore the empty string.
        return (
            df.fillna("", "shop_key").select(*self.columns, "run_id")
            if self.by_shop
            else df
        )

    def read_run(self, run_id: int) -> DataFrame:
        return self.read([run_id]).drop("run_id")

    def read_other_runs(self, run_id: int) -> DataFrame:
        return self.read(
            [other_id for other_id in self.run_ids() if other_id != run_id]
        )

    def not_in_other_runs(
        self, df: DataFrame, keys: Sequence[str], run_id: int
    ) -> DataFrame:
        """Anti-join a materialized ``df`` against all other runs on ``keys``. Those runs are scanned but not shuffled."""
        if set(self.run_ids()) <= {run_id}:
            return df
        return anti_join(
            df, build_key_filter(df, keys)(self.read_other_runs(run_id)), keys
        )

    def size_bytes(self, run_ids: Sequence[int]) -> int:
        return sum(
            self.folder.size_bytes(f"{RUN_PARTITION_PREFIX}{run_id}")
            for run_id in run_ids
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Runs write only changed rows, and the latest run wins."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.changes = RunTable(spark, f"{path}/changes", schema)
        self.snapshots = RunTable(spark, f"{path}/snapshots", schema)

    def upsert(self, df: DataFrame, run_id: int | None = None) -> None:
        """Upsert rows with unique keys under ``run_id``, which defaults to the next run.

        The table is compacted once enough change runs have accumulated and their total size reaches the snapshot's.
        This bounds write amplification to a constant multiple of what those runs wrote.
        """
        self.changes.write(df, self.changes.next_run_id() if run_id is None else run_id)
        snapshot_ids, change_ids = self._current_runs()
        has_enough_runs = len(change_ids) >= RUNS_BEFORE_COMPACTING
        if has_enough_runs and self.changes.size_bytes(
            change_ids
        ) >= self.snapshots.size_bytes(snapshot_ids):
            self.compact()

    def _current_runs(self) -> tuple[list[int], list[int]]:
        """Return the run ids of the latest snapshot, if any, and of the changes written after it."""
        snapshot_ids = self.snapshots.run_ids()[-1:]
        return snapshot_ids, [
            run_id
            for run_id in self.changes.run_ids()
            if not snapshot_ids or run_id > snapshot_ids[0]
        ]

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``keys_of``."""
        snapshot_ids, change_ids = self._current_runs()
        versions_df = self.snapshots.read(snapshot_ids).unionByName(
            self.changes.read(change_ids)
        )
        if keys_of is not None and (snapshot_ids or change_ids):
            versions_df = build_key_filter(keys_of, self.keys)(versions_df)
        if len(snapshot_ids) + len(change_ids) > 1:
            versions_df = first_per_key(versions_df, self.keys, [desc("run_id")])
        return versions_df.drop("run_id")

    def compact(self) -> None:
        """Write the current rows as a snapshot, so that reads can skip all existing change runs."""
        for latest_run_id in self.changes.run_ids()[-1:]:
            if not self.snapshots.has(latest_run_id):
                self.snapshots.write(self.read(), latest_run_id)
