"""Stream file arrivals from the import directory.

Spark's file source ignores names that start with ``_`` or ``.``, as well as any name it has already seen. The
directory listing is therefore written to a manifest table, which is streamed instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shipmatch.operators.exports import EXPORT_COLUMNS
from shipmatch.operators.joins import lookup, union_by_name
from shipmatch.plans.confirmation.intake import ingest_exports, retire
from shipmatch.plans.confirmation.workspace import Workspace
from shipmatch.scratch import materialize
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.import_tasks import LISTING_SCHEMA
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.streaming.batches import UNLIMITED_FILE_AGE, catch_up


def consume_arrivals(
    folder: ImportFolder,
    state_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass the listing of new files and a batch id to ``process_batch``, which must archive the files.

    Any batch left unfinished by an earlier call is replayed first, under its original id. Every file still in the
    directory is then treated as new, even if its name, size and content match an earlier file. The manifest and
    checkpoint are stored under ``state_path``.
    """
    manifest = RunTable(folder.spark, f"{state_path}/manifest", LISTING_SCHEMA)

    def process_pending_batches() -> None:
        reader = folder.spark.readStream.schema(LISTING_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        catch_up(reader.parquet(manifest.folder.path), state_path, process_batch)

    if manifest.run_ids():
        process_pending_batches()
    listing_df = materialize(folder.listing())
    if not listing_df.isEmpty():
        manifest.add(listing_df)
        process_pending_batches()


class ExportIntake:
    """Ingests each export exactly once and archives it, freeing the file name for stations that always reuse it."""

    def __init__(self, folder: ImportFolder, workspace: Workspace):
        self.folder, self.workspace = folder, workspace
        path = f"{workspace.folder.path}/deliveries"
        self.deliveries = KeyedTable(
            folder.spark,
            path,
            "source_file string, delivery_no bigint",
            ["source_file"],
        )

    def catch_up(self) -> None:
        consume_arrivals(self.folder, self.workspace.folder.path, self._store)

    def read(self) -> DataFrame:
        """Return all valid and invalid records with ``file_name`` and ``delivery_no``, a 1-based sequence per file name."""
        records_df = union_by_name(
            self.workspace.parcels.read(), self.workspace.invalid_references.read()
        )
        numbered_df = lookup(
            records_df,
            self.deliveries.changes.read(),
            ["run_id", "source_file"],
            "inner",
        )
        file_name = col("source_file").alias("file_name")
        return numbered_df.select(
            file_name, "delivery_no", "source_row", *EXPORT_COLUMNS, "order_number"
        )

    def _store(self, listing_df: DataFrame, batch_id: int) -> None:
        ingest_exports(self.folder, self.workspace, batch_id, listing=listing_df)
        if not self.deliveries.changes.has(batch_id):
            files_df = self.workspace.listings.read_run(batch_id)
            delivery_counts_df = lookup(
                files_df, self.deliveries.read(keys_of=files_df), ["source_file"]
            ).fillna(0, "delivery_no")
            self.deliveries.upsert(
                delivery_counts_df.withColumn("delivery_no", col("delivery_no") + 1),
                batch_id,
            )
        retire(self.folder, self.workspace, batch_id)
