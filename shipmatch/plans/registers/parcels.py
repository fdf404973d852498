"""A register of every parcel ever exported, which preserves the data after the export files are retired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shipmatch.operators.exports import (
    split_into_records,
    parse_parcel_records,
    filter_export_files,
)
from shipmatch.operators.joins import anti_join
from shipmatch.operators.matching import RECORD_KEY
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.sources.tables import column_names
from shipmatch.workers import run_concurrently

REGISTER_KEY = ("parcel_number", "parcel_reference1")
FILE_KEY = ("source_file", "landed_at")
RECORDS_SCHEMA = """
    parcel_number string, parcel_reference1 string, recipient_zip string, source_file string, source_row bigint,
    landed_at timestamp_ntz"""
# An entry holds its key's latest record, whether that record came from a merge, and aggregates over all its records.
ENTRIES = f"{RECORDS_SCHEMA}, merged boolean, times_seen bigint, times_merged bigint, first_landed_at timestamp_ntz"


class ParcelRegister:
    """Stores one entry per tracking number and reference. Loads are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.entries = KeyedTable(spark, f"{path}/entries", ENTRIES, REGISTER_KEY)
        self.files = RunTable(
            spark, f"{path}/merged_files", "source_file string, landed_at timestamp_ntz"
        )
        self.unnumbered = RunTable(spark, f"{path}/unnumbered_records", RECORDS_SCHEMA)

    def exists(self) -> bool:
        return bool(self.entries.changes.run_ids())

    def create(self, history: DataFrame) -> None:
        """Seed a new register from historical parcel records."""
        self._load(history, merged=False)

    def merge(self, records: DataFrame) -> None:
        """Upsert the records of new files. Files already merged, identified by name and landing time, are skipped."""
        merged_files = self.files.read(self.entries.changes.run_ids())
        self._load(
            materialize(
                anti_join(records, merged_files, FILE_KEY).select(
                    *column_names(RECORDS_SCHEMA)
                )
            ),
            merged=True,
        )

    def read(self) -> DataFrame:
        """Return the entries. ``origin`` indicates whether merges left an entry unchanged, inserted it or updated it."""
        times_merged = col("times_merged")
        origin = (
            when(times_merged == 0, "kept")
            .when(times_merged == col("times_seen"), "inserted")
            .otherwise("updated")
        )
        last_landed_at = col("landed_at").alias("last_landed_at")
        entries = self.entries.read().withColumn("origin", origin)
        return entries.select(
            *REGISTER_KEY,
            "recipient_zip",
            "times_seen",
            "first_landed_at",
            last_landed_at,
            "origin",
        )

    def _load(self, records: DataFrame, merged: bool) -> None:
        """Load the records as one run, committed by upserting the entries last.

        Until that commit the files do not count as merged, and a retry overwrites the partial run.
        """
        run_id = self.entries.changes.next_run_id()
        has_parcel_number = col("parcel_number").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self.files.write(
                records.filter(lit(merged)).select(*FILE_KEY).distinct(), run_id
            ),
            lambda: self.unnumbered.write(records.filter(~has_parcel_number), run_id),
        )
        new_entries = records.filter(has_parcel_number).select(
            *column_names(RECORDS_SCHEMA),
            lit(merged).alias("merged"),
            lit(1).alias("times_seen"),
            lit(int(merged)).alias("times_merged"),
            col("landed_at").alias("first_landed_at"),
        )
        updated_entries = (
            self.entries.read(keys_of=new_entries)
            .unionByName(new_entries)
            .groupBy(*REGISTER_KEY)
            .agg(
                F.max(
                    struct("landed_at", "merged", *RECORD_KEY, "recipient_zip")
                ).alias("last"),
                F.sum("times_seen").alias("times_seen"),
                F.sum("times_merged").alias("times_merged"),
                F.min("first_landed_at").alias("first_landed_at"),
            )
        )
        self.entries.upsert(updated_entries.select("*", "last.*"), run_id)


def update_parcel_register(inputs: Inputs, path: str) -> DataFrame:
    """Merge ``export_files`` into the register at ``path`` and return it. A new one is seeded from ``parcels``."""
    register = ParcelRegister(inputs.spark, path)
    if not register.exists():
        register.create(inputs.table("parcels"))
    register.merge(
        parse_parcel_records(
            split_into_records(filter_export_files(inputs.table("export_files")))
        )
    )
    return register.read()
