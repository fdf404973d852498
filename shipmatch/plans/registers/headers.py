"""A snapshot of the order headers on the cluster, kept current by a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shipmatch.operators.joins import anti_join, lookup
from shipmatch.operators.orders import changed_headers, last_changes
from shipmatch.plans.inputs import Inputs
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.sources.tables import SCHEMAS
from shipmatch.workers import run_concurrently

INITIAL_SNAPSHOT_RUN_ID = 0


class HeaderSnapshot:
    """Stores the initial snapshot of the headers and the latest change to each order.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.copied = RunTable(
            spark, f"{path}/copied_headers", SCHEMAS["order_headers"]
        )
        self.deciding = KeyedTable(
            spark, f"{path}/last_changes", SCHEMAS["order_changes"], ["orderid"]
        )
        self.quarantine = RunTable(
            spark, f"{path}/changes_without_order", SCHEMAS["order_changes"]
        )

    def exists(self) -> bool:
        return self.copied.has(INITIAL_SNAPSHOT_RUN_ID)

    def create(self, headers: DataFrame) -> None:
        self.copied.write(headers, INITIAL_SNAPSHOT_RUN_ID)

    def apply(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes. Changes may be duplicated or arrive out of order."""
        version = struct("changed_at", "change_id")
        applied_versions = self.deciding.read(keys_of=changes).select(
            "orderid", version.alias("applied")
        )
        newer_changes = lookup(last_changes(changes), applied_versions, ["orderid"])
        newer_changes = newer_changes.filter(
            col("applied").isNull() | (version > col("applied"))
        )
        null_key_changes = anti_join(
            changes.filter(col("orderid").isNull()).distinct(),
            self.quarantine.read(),
            ["change_id"],
        )
        run_concurrently(
            self.spark,
            lambda: self.deciding.upsert(newer_changes),
            lambda: self.quarantine.add(null_key_changes),
        )

    def read(self) -> DataFrame:
        """Return the current headers, with ``last_change_id`` set on those that have changed."""
        return changed_headers(self.copied.read().drop("run_id"), self.deciding.read())


def update_header_snapshot(inputs: Inputs, path: str) -> DataFrame:
    """Apply ``order_changes`` to the snapshot at ``path`` and return it. A new one is seeded from ``order_headers``."""
    snapshot = HeaderSnapshot(inputs.spark, path)
    if not snapshot.exists():
        snapshot.create(inputs.table("order_headers"))
    snapshot.apply(inputs.table("order_changes"))
    return snapshot.read()
