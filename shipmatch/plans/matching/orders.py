"""Order-side inputs to the match: enabled shops, their orders and their open items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shipmatch.errors import raise_if_invalid
from shipmatch.operators.joins import anti_join
from shipmatch.operators.orders import PLACED_AT, join_order_lines, unnumbered_items
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import new_scratch_path
from shipmatch.sources.store import RunTable
from shipmatch.sources.tables import SCHEMAS

INVALID_SHOPS_SCHEMA = "shop_key string, reason string"
UNNUMBERED_ITEMS_SCHEMA = (
    f"shop_key string, {PLACED_AT} timestamp_ntz, {SCHEMAS['order_lines']}"
)


def validate_shop_settings(inputs: Inputs) -> None:
    """Raise if a listed shop has missing or malformed settings. The error message contains no credentials."""
    raise_if_invalid(inputs.shop_faults, "Some listed shops have no usable settings")


def validate_order_numbers(inputs: Inputs) -> None:
    """Raise if an open order has no order number. Closed orders and shops that are not enabled are ignored."""
    invalid_orders = unnumbered_items(inputs.orders, inputs.lines).select(
        "shop_key", "orderid"
    )
    raise_if_invalid(invalid_orders, "Some open orders have no order number")


def enabled_shops(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the shops to process, without credentials.

    Listed shops with missing or malformed settings are written to ``output``, or raise an error if ``strict`` is set.
    """
    inputs = Inputs(spark, data_dir)
    if strict:
        validate_shop_settings(inputs)
    RunTable(
        spark, output or new_scratch_path(spark, "shop_faults"), INVALID_SHOPS_SCHEMA
    ).add(inputs.shop_faults)
    return inputs.shops


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active order once per enabled shop whose storefront pattern it matches."""
    return Inputs(spark, data_dir).orders


def open_items(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Join the enabled shops' active order headers to their lines and add the numeric order number.

    Rows without an order number are quarantined in ``output``, or raise an error if ``strict`` is set.
    """
    inputs = Inputs(spark, data_dir)
    if strict:
        validate_order_numbers(inputs)
    lines = inputs.table("order_lines")
    quarantine = RunTable(
        spark,
        output or new_scratch_path(spark, "unnumbered_items"),
        UNNUMBERED_ITEMS_SCHEMA,
    )
    quarantine.add(unnumbered_items(inputs.orders, lines))
    return join_order_lines(inputs.orders, lines).select(
        "shop_key", "order_number", PLACED_AT, *lines.columns
    )


def itemless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's active orders without lines. They produce no open items, so other reports omit them."""
    inputs = Inputs(spark, data_dir)
    itemless = anti_join(
        inputs.orders, inputs.lines.filter(col("orderid").isNotNull()), ["orderid"]
    )
    return itemless.groupBy("shop_key", "orderid").agg(
        count("*").alias("header_rows"), F.max(PLACED_AT).alias(PLACED_AT)
    )
