"""Build open items from order headers and lines, and apply a change feed to the headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shipmatch.functions.keys import order_number
from shipmatch.operators.joins import anti_join
from shipmatch.operators.selection import first_per_key, with_column_no_pushdown
from shipmatch.operators.shops import ShopPatternMatcher

PLACED_AT = "datetimeorderplaced"
FIRST_NAME = "shipmentdetails_firstname"
SURNAME = "shipmentdetails_surname"
HEADER_COLUMNS = ("orderid", "active_order", "winkel", PLACED_AT)
DELETE = "delete"


def with_order_number(df: DataFrame) -> DataFrame:
    """Add the ``order_number`` parsed from each row's order id, or null if it has none."""
    return with_column_no_pushdown(df, "order_number", order_number("orderid"))


def filter_numbered_orders(df: DataFrame) -> DataFrame:
    """Add ``order_number`` to headers or lines and keep the rows that have one."""
    return with_order_number(df).filter(col("order_number").isNotNull())


def get_active_orders(
    headers: DataFrame, shop_matcher: ShopPatternMatcher
) -> DataFrame:
    """Return one row per active header and matching enabled shop. Duplicate headers are preserved."""
    return shop_matcher.assign(headers.filter("active_order").drop("active_order"))


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the latest order time per shop and order id, so duplicate headers cannot fan out the join to lines."""
    return orders.groupBy("shop_key", "orderid").agg(F.max(PLACED_AT).alias(PLACED_AT))


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join orders to their lines that have an order number. Order ids must match exactly, including any suffix."""
    return filter_numbered_orders(lines).join(orders, "orderid")


def unnumbered_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that ``join_order_lines`` excludes because their order id has no order number."""
    return lines.filter(order_number("orderid").isNull()).join(orders, "orderid")


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, breaking timestamp ties by position in the feed."""
    valid_changes = changes.filter(col("orderid").isNotNull())
    return first_per_key(
        valid_changes, ["orderid"], [desc("changed_at"), desc("change_id")]
    )


def changed_headers(headers: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each order's latest change as an upsert or delete. Upserted headers record it in ``last_change_id``."""
    upserts = latest_changes.filter(col("change_kind") != DELETE)
    upserts = upserts.select(*HEADER_COLUMNS, col("change_id").alias("last_change_id"))
    return upserts.unionByName(
        anti_join(headers, latest_changes, ["orderid"]), allowMissingColumns=True
    )
