"""Replay parcels that land before their order exists, which a job that reads each export once would never confirm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shipmatch.functions.times import SECOND, to_micros, whole
from shipmatch.operators.joins import anti_join, lookup
from shipmatch.operators.matching import (
    ITEM_KEY,
    ITEM_ID,
    MATCH_KEY,
    RECORD_KEY,
    match,
    filter_valid_references,
)
from shipmatch.operators.orders import PLACED_AT, join_order_lines
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import RunTable

WAITING_PARCELS_SCHEMA = """
    order_number bigint, postcode string, parcel_number string, source_file string, source_row bigint,
    landed_at timestamp_ntz"""


def waiting_parcels(parcels: DataFrame, items: DataFrame) -> DataFrame:
    """Return the parcels that have no open order or that landed before one of their orders was placed."""
    orders = items.groupBy(*MATCH_KEY).agg(
        F.max(PLACED_AT).alias(PLACED_AT), count("*").alias("items")
    )
    early_parcels = lookup(parcels, orders, MATCH_KEY).filter(
        col("items").isNull() | (col("landed_at") < col(PLACED_AT))
    )
    return early_parcels.select(*parcels.columns)


def early_parcel_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the items whose parcels all landed before the order existed, each with the parcel matched on replay.

    Early parcels are appended to the waiting table at ``output`` and the whole table is rematched, so a later
    run can still match parcels whose export files are no longer available.
    """
    inputs = Inputs(spark, data_dir)
    # If any of an order's headers has a null timestamp, treat the order as having always existed.
    exists_since = when(count(PLACED_AT) == count("*"), F.min(PLACED_AT)).alias(
        "exists_since"
    )
    orders = inputs.orders.groupBy("shop_key", "orderid").agg(
        F.max(PLACED_AT).alias(PLACED_AT), exists_since
    )
    items = materialize(
        join_order_lines(
            orders,
            inputs.lines.select("orderid", ITEM_ID, "postcode").dropna(subset=ITEM_ID),
        )
    )
    parcels = filter_valid_references(inputs.parcels).dropna(subset="parcel_number")

    waiting_table = RunTable(
        spark,
        output or new_scratch_path(spark, "waiting_parcels"),
        WAITING_PARCELS_SCHEMA,
    )
    waiting_table.add(
        anti_join(
            waiting_parcels(parcels, items),
            waiting_table.read(),
            [*RECORD_KEY, "landed_at"],
        )
    )
    replayed_matches = match(items, waiting_table.read())

    latest_arrivals = parcels.groupBy(*MATCH_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    order_existed = col("exists_since").isNull() | (
        col("landed_at") >= col("exists_since")
    )
    already_matched = lookup(items, latest_arrivals, MATCH_KEY, "inner").filter(
        order_existed
    )
    waited_seconds = whole(to_micros(PLACED_AT) - to_micros("landed_at"), SECOND).alias(
        "waited_seconds"
    )
    return anti_join(replayed_matches, already_matched, ITEM_KEY).select(
        *ITEM_KEY, "order_number", "parcel_number", *RECORD_KEY, waited_seconds
    )
