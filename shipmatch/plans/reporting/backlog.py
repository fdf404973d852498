"""Backlog reports: the confirmation funnel for open items and the reasons items remain unconfirmed."""

from datetime import datetime
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    when,
)

from shipmatch.functions.times import DAY, to_micros, timestamp_ntz_literal, whole
from shipmatch.operators.calls import SUCCESS
from shipmatch.operators.joins import with_exists_flag, anti_join, lookup, union_by_name
from shipmatch.operators.matching import (
    ITEM_KEY,
    ITEM_ID,
    MATCH_KEY,
    get_first_parcels,
    get_unmatched_items,
    filter_valid_references,
    best_match_value,
)
from shipmatch.operators.orders import PLACED_AT, join_order_lines
from shipmatch.operators.selection import top_n_per_key
from shipmatch.plans.inputs import DEFAULT_RUN_TIME, Inputs
from shipmatch.scratch import materialize

FUNNEL_STAGES = ("open", "matched", "submitted", "accepted", "confirmed")


def shop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each enabled shop's open items that reach the matched, submitted, accepted and confirmed stages."""
    inputs = Inputs(spark, data_dir)
    successful_lookups = inputs.lookups.filter(col("status") == SUCCESS)
    item_events = union_by_name(
        lookup(inputs.items, get_first_parcels(inputs.parcels), MATCH_KEY),
        inputs.requests.select(*ITEM_KEY, "accepted"),
        successful_lookups.select(
            "shop_key", col("entity_id").alias(ITEM_ID), "successful"
        ),
    )
    item_stages = (
        item_events.filter(col(ITEM_ID).isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(
            bool_or(col("order_number").isNotNull()).alias("open"),
            best_match_value(col("parcel_number").isNotNull()).alias("matched"),
            bool_or(col("accepted").isNotNull()).alias("submitted"),
            bool_or("accepted").alias("accepted"),
            bool_or("successful").alias("confirmed"),
        )
    )
    stage_conditions = accumulate(map(col, FUNNEL_STAGES), and_)
    counts = item_stages.groupBy("shop_key").agg(
        *(
            count_if(condition).alias(f"{stage}_count")
            for stage, condition in zip(FUNNEL_STAGES, stage_conditions)
        )
    )
    funnel = inputs.shops.select("shop_key").join(counts, "shop_key", "left").fillna(0)
    return funnel.withColumn(
        "confirmed_share", try_divide("confirmed_count", "open_count")
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each shop's unmatched open items by reason and age band, in days as of ``run_time``."""
    inputs = Inputs(spark, data_dir)
    age = col("age")
    age_band = (
        when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age < 2, "0-1")
        .when(age < 7, "2-6")
        .when(age < 28, "7-27")
        .otherwise("28+")
    )
    backlog = get_unmatched_items(inputs.items, inputs.parcels)
    backlog_with_age = backlog.withColumn(
        "age",
        whole(to_micros(timestamp_ntz_literal(run_time)) - to_micros(PLACED_AT), DAY),
    )
    band_counts = backlog_with_age.groupBy(
        "shop_key", "reason", age_band.alias("age_band")
    ).agg(
        count("*").alias("item_count"),
        count_distinct("order_number").alias("order_count"),
        F.min(PLACED_AT).alias("oldest_placed_at"),
    )
    shop_total = F.sum("item_count").over(Window.partitionBy("shop_key"))
    return band_counts.withColumn("shop_share", col("item_count") / shop_total)


def product_backlog_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each shop's ``top`` products, ranked by the number of open items whose order has no parcel."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders.groupBy("shop_key", "orderid").agg(
        F.min(PLACED_AT).alias(PLACED_AT)
    )
    items = join_order_lines(orders, inputs.lines.dropna(subset=ITEM_ID)).select(
        *ITEM_KEY, "order_number", "order_ean", PLACED_AT
    )
    items = materialize(
        with_exists_flag(
            items, filter_valid_references(inputs.parcels), ["order_number"], "labelled"
        )
    )
    unlabelled_items = anti_join(
        items.filter(~col("labelled") & col("order_ean").isNotNull()),
        items.filter("labelled"),
        ITEM_KEY,
    )
    product_counts = unlabelled_items.groupBy("shop_key", "order_ean").agg(
        count_distinct(ITEM_ID).alias("item_count"),
        count_distinct("order_number").alias("order_count"),
        F.min(PLACED_AT).alias("oldest_placed_at"),
    )
    return top_n_per_key(
        product_counts,
        ["shop_key"],
        [desc("item_count"), "order_ean"],
        top,
        "product_rank",
    )
