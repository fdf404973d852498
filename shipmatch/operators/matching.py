"""Match parcels to the open items they confirm, and report why the rest are unmatched.

Items join to parcels on order number and exact postcode, using null-safe equality. Candidate pairs for
each shop and item are ranked by newest order, then smallest order id, then the parcel that was read first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    when,
)

from shipmatch.functions.keys import parse_reference_number
from shipmatch.functions.times import descending_time_key
from shipmatch.operators.joins import (
    with_exists_flag,
    semi_join,
    anti_join,
    lookup,
    build_key_filter,
)
from shipmatch.operators.orders import PLACED_AT, filter_numbered_orders
from shipmatch.operators.selection import first_per_key, with_column_no_pushdown
from shipmatch.scratch import materialize

ITEM_ID = "order_orderitemid"
ITEM_KEY = ("shop_key", ITEM_ID)
MATCH_KEY = ("order_number", "postcode")
RECORD_KEY = ("source_file", "source_row")


def with_match_key(parcels: DataFrame) -> DataFrame:
    """Add ``postcode`` and the ``order_number`` parsed from each parcel's reference (null if invalid)."""
    parsed_parcels = with_column_no_pushdown(
        parcels, "order_number", parse_reference_number("parcel_reference1")
    )
    return parsed_parcels.withColumn("postcode", col("recipient_zip"))


def filter_valid_references(parcels: DataFrame) -> DataFrame:
    """Return the parcels with a valid reference."""
    return parcels.filter(col("order_number").isNotNull())


def is_complete_match() -> Column:
    """Return whether a match has the item id and tracking number required for a confirmation."""
    return col(ITEM_ID).isNotNull() & col("parcel_number").isNotNull()


def match_sort_key(placed_at: Column | str = PLACED_AT) -> list[Column]:
    """Return the ascending sort key that ranks an item's candidate pairs, best first."""
    return [descending_time_key(placed_at), col("orderid"), *map(col, RECORD_KEY)]


def best_match_value(
    value: Column, placed_at: Column | str = PLACED_AT, among: Column | bool = True
) -> Column:
    """Aggregate an item's rows to the ``value`` of its best match, ignoring rows without a parcel."""
    return min_by(
        value,
        when(
            col("source_file").isNotNull() & among, struct(*match_sort_key(placed_at))
        ),
    )


def get_first_parcels(parcels: DataFrame, keys: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Return the first valid parcel per key. Later parcels can never rank first, so they need not be joined."""
    return first_per_key(filter_valid_references(parcels), keys, RECORD_KEY)


def match(items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the best match for each shop and item that has one, with the columns of both sides."""
    pairs = lookup(items, get_first_parcels(parcels), MATCH_KEY, "inner")
    return first_per_key(
        pairs, ITEM_KEY, [desc_nulls_last(PLACED_AT), "orderid", *RECORD_KEY]
    )


def match_by_arrival(items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Match each file independently and return each item's best match from the first file where it is complete.

    This is almost always the earliest parcel with a parcel number across the item's match keys. It can only
    differ if the item has several keys and a parcel without a number may outrank it within the same file,
    so only those items are joined against every file.
    """
    columns = [
        *ITEM_KEY,
        "order_number",
        "orderid",
        PLACED_AT,
        "parcel_number",
        *RECORD_KEY,
    ]
    arrival_order = ["landed_at", "source_file"]
    is_number_missing = col("parcel_number").isNull()
    items = items.filter(col(ITEM_ID).isNotNull())
    per_file = get_first_parcels(parcels, [*MATCH_KEY, "source_file"])

    earliest_parcel = F.min(
        when(~is_number_missing, struct(*arrival_order, "source_row", "parcel_number"))
    )
    per_key = per_file.groupBy(*MATCH_KEY).agg(
        earliest_parcel.alias("earliest"), bool_or(is_number_missing).alias("has_gap")
    )
    pairs = lookup(
        items, per_key.select(*MATCH_KEY, "earliest.*", "has_gap"), MATCH_KEY, "inner"
    )
    match_key = struct(*MATCH_KEY)
    per_item = materialize(
        pairs.groupBy(*ITEM_KEY).agg(
            min_by(
                struct(*columns),
                when(~is_number_missing, struct(*arrival_order, *match_sort_key())),
            ).alias("winner"),
            (bool_or("has_gap") & (F.min(match_key) != F.max(match_key))).alias(
                "contested"
            ),
        )
    )
    resolved_matches = per_item.filter(
        ~col("contested") & col("winner").isNotNull()
    ).select("winner.*")

    ambiguous_items = semi_join(items, per_item.filter("contested"), ITEM_KEY)
    best_per_file = first_per_key(
        lookup(ambiguous_items, per_file, MATCH_KEY, "inner"),
        [*ITEM_KEY, "source_file"],
        match_sort_key(),
    )
    return resolved_matches.unionByName(
        first_per_key(
            best_per_file.filter(~is_number_missing), ITEM_KEY, arrival_order
        ).select(*columns)
    )


def get_item_outcomes(items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return one row per shop and item with its newest order and a ``reason``, which is null if it is confirmed."""
    pairs = lookup(items, get_first_parcels(parcels), MATCH_KEY)
    pairs = with_exists_flag(
        pairs, filter_valid_references(parcels), ["order_number"], "labelled"
    )
    per_item = pairs.groupBy(*ITEM_KEY).agg(
        min_by(
            struct("order_number", PLACED_AT),
            struct(descending_time_key(PLACED_AT), "orderid"),
        ).alias("newest"),
        best_match_value(col("parcel_number").isNotNull()).alias("numbered"),
        bool_or("labelled").alias("labelled"),
    )
    reason = (
        when(col(ITEM_ID).isNull(), "no_item_id")
        .when(col("numbered"), None)
        .when(~col("numbered"), "no_parcel_number")
        .when(col("labelled"), "postcode_differs")
        .otherwise("no_parcel")
    )
    return per_item.select(*ITEM_KEY, "newest.*", reason.alias("reason"))


def get_unmatched_items(items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the open items that are not confirmed, with the ``reason``."""
    return get_item_outcomes(items, parcels).filter(col("reason").isNotNull())


def get_unmatched_parcels(
    parcels: DataFrame, matches: DataFrame, items: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the parcel records that are not in ``matches``, with the ``reason``."""
    unmatched = materialize(
        anti_join(filter_valid_references(parcels), matches, RECORD_KEY)
    )
    filter_to_unmatched = build_key_filter(unmatched, ["order_number"])
    items = filter_to_unmatched(items.select(*MATCH_KEY))
    known_orders = filter_to_unmatched(filter_numbered_orders(lines)).select(
        "order_number", lit(False).alias("is_open")
    )
    open_orders = items.select("order_number", lit(True).alias("is_open"))
    order_status = (
        known_orders.unionByName(open_orders)
        .groupBy("order_number")
        .agg(bool_or("is_open").alias("is_open"))
    )
    unmatched = lookup(unmatched, order_status, ["order_number"])
    reason = (
        when(col("is_open").isNull(), "unknown_order")
        .when(~col("is_open"), "order_not_open")
        .when(~col("pairs"), "postcode_differs")
        .otherwise("superseded")
    )
    classified_parcels = with_exists_flag(unmatched, items, MATCH_KEY, "pairs").select(
        *parcels.columns, reason.alias("reason")
    )
    invalid_parcels = parcels.filter(col("order_number").isNull()).withColumn(
        "reason", lit("invalid_reference")
    )
    return classified_parcels.unionByName(invalid_parcels)
