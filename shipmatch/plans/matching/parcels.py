"""Parse parcel references, match parcels to open items and report unmatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from shipmatch.functions.keys import item_tokens
from shipmatch.operators.matching import (
    ITEM_KEY,
    ITEM_ID,
    RECORD_KEY,
    get_unmatched_items,
    get_unmatched_parcels,
    match,
    filter_valid_references,
)
from shipmatch.operators.orders import PLACED_AT, join_order_lines
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import RunTable
from shipmatch.sources.tables import SCHEMAS

UNMATCHED_PARCELS_SCHEMA = f"{SCHEMAS['parcels']}, order_number bigint, reason string"


def parcel_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order number and item tokens of each parcel record with a valid reference."""
    tokens = item_tokens("parcel_reference1")
    return filter_valid_references(Inputs(spark, data_dir).parcels).select(
        *RECORD_KEY,
        "parcel_number",
        "recipient_zip",
        "order_number",
        size(tokens).alias("token_count"),
        array_join(tokens, ",").alias("item_tokens"),
    )


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate pairs of open items and parcels, including duplicates, to help explain match results."""
    inputs = Inputs(spark, data_dir)
    parcels = (
        filter_valid_references(inputs.parcels)
        .withColumnRenamed("order_number", "typed_number")
        .drop("postcode")
    )
    join_cond = [
        col("order_number") == col("typed_number"),
        col("postcode").eqNullSafe(col("recipient_zip")),
    ]
    pairs = join_order_lines(inputs.orders, inputs.lines).join(parcels, join_cond)
    return pairs.select(
        "shop_key",
        "orderid",
        "order_number",
        ITEM_ID,
        PLACED_AT,
        "parcel_number",
        "recipient_zip",
        *RECORD_KEY,
    )


def shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking number used to confirm each open item of each shop."""
    return Inputs(spark, data_dir).matches.select(
        *ITEM_KEY, "order_number", "parcel_number"
    )


def unmatched_parcels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the parcel records not used to confirm any item, with the reason.

    The full records are written to ``output`` so that they can be reprocessed.
    """
    inputs = Inputs(spark, data_dir)
    items = materialize(inputs.items)
    unmatched = get_unmatched_parcels(
        inputs.parcels, match(items, inputs.parcels), items, inputs.lines
    )
    stored = RunTable(
        spark,
        output or new_scratch_path(spark, "unmatched_parcels"),
        UNMATCHED_PARCELS_SCHEMA,
    ).add(unmatched)
    return stored.select(
        *RECORD_KEY, "parcel_number", "parcel_reference1", "order_number", "reason"
    )


def unshipped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open items that get no shipment confirmation, with the reason."""
    inputs = Inputs(spark, data_dir)
    return get_unmatched_items(inputs.items, inputs.parcels)
