"""Data quality checks for order table issues that cause the match to drop or misassign items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from shipmatch.errors import raise_if_invalid
from shipmatch.functions.keys import order_id_error
from shipmatch.operators.joins import with_exists_flag, semi_join, union_by_name
from shipmatch.operators.matching import ITEM_ID
from shipmatch.operators.orders import HEADER_COLUMNS
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.session import use_small_tasks


def order_id_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the order ids in the order lines that contain no valid order number.

    An id is ``blocking`` if its order is open in an enabled shop. If ``strict`` is set, blocking ids raise an error.
    """
    inputs = Inputs(spark, data_dir)
    error_reason = order_id_error("orderid")
    invalid_ids = (
        inputs.lines.filter(error_reason.isNotNull())
        .groupBy("orderid")
        .agg(count("*").alias("line_rows"))
    )
    flagged = with_exists_flag(
        invalid_ids,
        inputs.orders.filter(error_reason.isNotNull()),
        ["orderid"],
        "blocking",
    )
    if strict:
        raise_if_invalid(
            flagged.filter("blocking"), "Some open orders have no order number"
        )
    return flagged.select(
        "orderid", error_reason.alias("reason"), "line_rows", "blocking"
    )


def order_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order headers and lines for consistency, returning one row per order id and issue."""
    inputs = Inputs(spark, data_dir)
    order_items = inputs.lines.select("orderid", ITEM_ID).dropna().distinct()
    shared_items = order_items.groupBy(ITEM_ID).count().filter(col("count") > 1)
    check_inputs = (
        inputs.table("order_headers")
        .groupBy(*HEADER_COLUMNS)
        .agg(count("*").alias("headers")),
        inputs.lines.groupBy("orderid", "postcode").agg(count("*").alias("lines")),
        semi_join(order_items, shared_items, [ITEM_ID]),
    )
    order_stats = (
        union_by_name(*check_inputs)
        .groupBy("orderid")
        .agg(
            coalesce(F.sum("headers"), lit(0)).alias("header_rows"),
            coalesce(F.sum("lines"), lit(0)).alias("line_rows"),
            count("headers").alias("header_versions"),
            count("lines").alias("postcodes"),
            count(ITEM_ID).alias("shared_items"),
        )
    )
    issues = order_stats.select(
        "orderid",
        explode(_order_id_issues()).alias("issue"),
        "header_rows",
        "line_rows",
    )
    with use_small_tasks(
        spark, inputs.table("order_headers").count() + inputs.lines.count()
    ):
        return materialize(issues.dropna(subset="issue"))


def _order_id_issues() -> Column:
    checks = {
        "no_lines": col("line_rows") == 0,
        "no_header": col("header_rows") == 0,
        "repeated_header": (col("header_rows") > 1) & (col("header_versions") == 1),
        "conflicting_header": col("header_versions") > 1,
        "several_postcodes": col("postcodes") > 1,
        "shared_item": col("shared_items") > 0,
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    return when(col("orderid").isNull(), lit(["null_id"])).otherwise(issues)


def shop_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops that handle each storefront's open orders.

    Orders that match no shop are never confirmed, and orders that match several are confirmed more than once.
    """
    inputs = Inputs(spark, data_dir)
    active_headers = inputs.table("order_headers").filter("active_order")
    storefronts = inputs.patterns.with_shop_keys(
        active_headers.groupBy("winkel").agg(count("*").alias("active_headers"))
    )
    shop_count = size("shop_keys")
    return storefronts.select(
        "winkel",
        "active_headers",
        shop_count.alias("shop_count"),
        array_join("shop_keys", ",").alias("shop_keys"),
        when(shop_count == 0, "none")
        .when(shop_count == 1, "single")
        .otherwise("several")
        .alias("coverage"),
    )
