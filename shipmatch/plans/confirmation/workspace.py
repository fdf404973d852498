"""Persistent state and outputs of the confirmation job, stored under one root folder."""

from pyspark.sql import SparkSession

from shipmatch.operators.calls import FAILED_CALLS_SCHEMA
from shipmatch.plans.confirmation.lookups import LOOKUP_LIST_SCHEMA
from shipmatch.plans.confirmation.outbox import Outbox
from shipmatch.plans.matching.orders import (
    INVALID_SHOPS_SCHEMA,
    UNNUMBERED_ITEMS_SCHEMA,
)
from shipmatch.sources.folders import Folder
from shipmatch.sources.import_tasks import LISTING_SCHEMA
from shipmatch.sources.store import RunTable

RECORDS_SCHEMA = """
    source_file string, source_row bigint, parcel_number string, parcel_reference1 string, recipient_zip string,
    order_number bigint, landed_at timestamp_ntz"""
UNUSABLE_FILES_SCHEMA = (
    "source_file string, header string, missing_columns string, reason string"
)
UNSHIPPED_ITEMS_SCHEMA = """
    shop_key string, order_orderitemid string, order_number bigint, datetimeorderplaced timestamp_ntz, reason string"""
ARCHIVE_DIR = "archive"
QUARANTINE_DIR = "quarantine"


class Workspace:
    """The job's tables, each partitioned by run. ``path`` must be on the same file system as the import folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

        self.listings = RunTable(spark, f"{path}/listings", LISTING_SCHEMA)
        self.parcels = RunTable(spark, f"{path}/parcels", RECORDS_SCHEMA)
        self.outbox = Outbox(spark, path)
        self.lookup_list = RunTable(
            spark, f"{path}/lookup_list", LOOKUP_LIST_SCHEMA, by_shop=True
        )
        self.reports = Folder(spark, f"{path}/reports")
        self.sender_path = f"{path}/sender"

        self.shop_faults = RunTable(spark, f"{path}/shop_faults", INVALID_SHOPS_SCHEMA)
        self.unusable_files = RunTable(
            spark, f"{path}/unusable_files", UNUSABLE_FILES_SCHEMA
        )
        self.invalid_references = RunTable(
            spark, f"{path}/invalid_references", f"{RECORDS_SCHEMA}, reason string"
        )
        self.unnumbered_items = RunTable(
            spark, f"{path}/unnumbered_items", UNNUMBERED_ITEMS_SCHEMA
        )
        self.unmatched_parcels = RunTable(
            spark, f"{path}/unmatched_parcels", f"{RECORDS_SCHEMA}, reason string"
        )
        self.unshipped_items = RunTable(
            spark, f"{path}/unshipped_items", UNSHIPPED_ITEMS_SCHEMA
        )
        self.failed_calls = RunTable(spark, f"{path}/failed_calls", FAILED_CALLS_SCHEMA)
