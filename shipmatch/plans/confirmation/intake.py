"""Ingest exports from the import folder, and archive or quarantine them once a run has processed them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from shipmatch.errors import raise_if_invalid
from shipmatch.operators.exports import (
    unusable_files,
    parse_export_columns,
    drop_header_rows,
)
from shipmatch.operators.joins import with_exists_flag
from shipmatch.operators.matching import filter_valid_references, with_match_key
from shipmatch.plans.confirmation.workspace import (
    ARCHIVE_DIR,
    QUARANTINE_DIR,
    Workspace,
)
from shipmatch.scratch import materialize
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.store import RUN_PARTITION_PREFIX
from shipmatch.workers import run_concurrently


def ingest_exports(
    folder: ImportFolder,
    workspace: Workspace,
    run_id: int,
    *,
    listing: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the listed exports (default: all) into the workspace and return the run's records with a valid reference.

    Unusable files and invalid references are recorded in separate tables; in strict mode an unusable file raises
    an error instead. The listing is committed last. Once it exists, the run is pinned to those files and never
    reads them again.
    """
    if not workspace.listings.has(run_id):
        listing = materialize(folder.listing() if listing is None else listing)
        parsed = materialize(
            with_match_key(parse_export_columns(folder.raw_records(listing))).drop(
                "postcode"
            )
        )
        if strict:
            raise_if_invalid(unusable_files(parsed), "Some exports are unusable")
        records = drop_header_rows(parsed)
        invalid_records = records.filter(col("order_number").isNull()).withColumn(
            "reason", lit("invalid_reference")
        )
        with workspace.listings.folder.publishing(
            f"{RUN_PARTITION_PREFIX}{run_id}"
        ) as staging_path:
            run_concurrently(
                workspace.spark,
                lambda: workspace.parcels.write(
                    filter_valid_references(records), run_id
                ),
                lambda: workspace.invalid_references.write(invalid_records, run_id),
                lambda: workspace.unusable_files.write(unusable_files(parsed), run_id),
                lambda: listing.write.parquet(staging_path),
            )
    return workspace.parcels.read_run(run_id).withColumn(
        "postcode", col("recipient_zip")
    )


def retire(folder: ImportFolder, workspace: Workspace, run_id: int) -> int:
    """Move a run's files to the archive, or to quarantine if they were unusable. Return the number moved."""
    if not workspace.listings.has(run_id):
        return 0
    listing = workspace.listings.read_run(run_id)
    files = with_exists_flag(
        listing, workspace.unusable_files.read_run(run_id), ["source_file"], "unusable"
    )
    destination = concat(
        when(col("unusable"), QUARANTINE_DIR).otherwise(ARCHIVE_DIR),
        lit(f"/{RUN_PARTITION_PREFIX}{run_id}"),
    )
    return folder.retire(
        files.select(*listing.columns, destination.alias("destination")),
        workspace.folder,
    )
