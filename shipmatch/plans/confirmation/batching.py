"""Ordering and fixed-size batching of shipment requests and status lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    size,
)

from shipmatch.operators.calls import REQUEST_SORT_COLUMNS
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID, is_complete_match
from shipmatch.operators.orders import PLACED_AT
from shipmatch.operators.sequences import (
    BATCH_SIZE,
    with_running_aggregates,
    batch_position_columns,
    group_into_batches,
    assign_range_slices,
)
from shipmatch.plans.inputs import Inputs


def _newest_order_first() -> list[Column]:
    return [desc_nulls_last(PLACED_AT), asc("orderid"), asc_nulls_last(ITEM_ID)]


def shipment_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group each shop's matched items into consecutive batches, newest order first."""
    matches = Inputs(spark, data_dir).matches.select(
        *ITEM_KEY, PLACED_AT, "orderid", "parcel_number"
    )
    return group_into_batches(
        matches,
        ["shop_key"],
        _newest_order_first(),
        [ITEM_ID, "parcel_number"],
        batch_size,
    ).select(
        "shop_key",
        "batch_no",
        size("members").alias("item_count"),
        array_join(f"members.{ITEM_ID}", ",", "").alias("item_ids"),
        array_join("members.parcel_number", ",", "").alias("parcel_numbers"),
    )


def send_sequence(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Flatten the batches into a send sequence, excluding items that cannot be confirmed.

    ``send_no`` numbers the items within a shop and ``order_turn`` within an order, so items with the same
    ``order_turn`` can be sent concurrently.
    """
    sort_cols = _newest_order_first()
    matches = Inputs(spark, data_dir).matches.select(
        *ITEM_KEY, "order_number", "parcel_number", PLACED_AT, "orderid"
    )
    slices = assign_range_slices(matches, ["shop_key"], sort_cols)
    ranked_by_shop = with_running_aggregates(
        slices,
        ["shop_key"],
        sort_cols,
        sums={"place": lit(1), "send_no": is_complete_match().cast("int")},
    )
    sendable = ranked_by_shop.withColumns(
        batch_position_columns(col("place"), batch_size)
    ).filter(is_complete_match())
    ranked_by_order = with_running_aggregates(
        sendable, ["shop_key", "order_number"], sort_cols, sums={"order_turn": lit(1)}
    )
    return ranked_by_order.select(
        *ITEM_KEY,
        "order_number",
        "parcel_number",
        "batch_no",
        "batch_pos",
        "send_no",
        "order_turn",
    )


def process_id_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group the process ids of each sender run and shop into consecutive batches, in submission order."""
    group_cols = ["run_id", "shop_key"]
    accepted = Inputs(spark, data_dir).requests.filter("accepted")
    deduplicated = accepted.select(
        *group_cols, *REQUEST_SORT_COLUMNS, "process_status_id"
    ).distinct()
    return group_into_batches(
        deduplicated,
        group_cols,
        REQUEST_SORT_COLUMNS,
        ["process_status_id", "sent_at"],
        batch_size,
    ).select(
        *group_cols,
        "batch_no",
        size("members").alias("id_count"),
        array_join("members.process_status_id", ",").alias("process_ids"),
        array_min("members.sent_at").alias("first_sent_at"),
    )
