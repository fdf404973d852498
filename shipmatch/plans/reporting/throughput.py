"""Throughput reports: parcel volumes, match rates and dispatch lead times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sha2,
    when,
    xxhash64,
)

from shipmatch.functions.times import DAY, SECOND, to_micros, week_start, whole
from shipmatch.operators.joins import with_exists_flag, lookup
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID, MATCH_KEY
from shipmatch.operators.orders import PLACED_AT, filter_numbered_orders
from shipmatch.operators.selection import top_n_per_key
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import KeyedTable

DAILY_SKETCHES_SCHEMA = "day date, record_count bigint, parcels binary, orders binary"
# 2^14 registers take 8 kB and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day share of parcel records that match any order line, open or not."""
    inputs = Inputs(spark, data_dir)
    record_count = col("count")
    key_counts = inputs.parcels.groupBy(
        col("landed_at").cast("date").alias("day"), *MATCH_KEY
    ).count()
    daily_counts = (
        with_exists_flag(
            key_counts, filter_numbered_orders(inputs.lines), MATCH_KEY, "tied"
        )
        .groupBy("day")
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum(
                when(col("order_number").isNotNull(), record_count).otherwise(0)
            ).alias("valid_count"),
            F.sum(when(col("tied"), record_count).otherwise(0)).alias("tied_count"),
        )
    )
    # Each day also contributes to the rolling windows of the next six days.
    exploded_counts = daily_counts.withColumn("later", explode(lit(list(range(7)))))
    same_day_counts = {
        name: F.max(when(col("later") == 0, col(name)))
        for name in daily_counts.columns[1:]
    }
    match_rates = exploded_counts.groupBy(
        date_add("day", "later").alias("landed_date")
    ).agg(
        *(count.alias(name) for name, count in same_day_counts.items()),
        (same_day_counts["tied_count"] / same_day_counts["record_count"]).alias(
            "tied_share"
        ),
        (F.sum("tied_count") / F.sum("record_count")).alias("tied_share_7d"),
    )
    return match_rates.dropna(subset="record_count")


def dispatch_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lead time from order placement to parcel export for matched items, per shop and week.

    The percentiles are exact. They are computed from a histogram with one-second buckets, whose size depends
    on the range of lead times rather than the number of items.
    """
    group_keys = ["shop_key", "week_start"]
    lead_time = col("lead")
    item_count = col("count")
    matches = Inputs(spark, data_dir).matches.filter(
        col(ITEM_ID).isNotNull() & (col("landed_at") >= col(PLACED_AT))
    )
    lead_seconds = whole(to_micros("landed_at") - to_micros(PLACED_AT), SECOND).alias(
        "lead"
    )
    histogram = matches.groupBy(
        "shop_key", week_start(col(PLACED_AT)).alias("week_start"), lead_seconds
    ).count()
    shop_week_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(item_count).over(shop_week_window.orderBy(lead_time)),
            "total": F.sum(item_count).over(shop_week_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum(item_count).alias("item_count"),
        (F.sum(lead_time.cast("double") * item_count) / F.sum(item_count)).alias(
            "mean_seconds"
        ),
        *(
            F.min(
                when(100 * col("so_far") >= percentile * col("total"), lead_time)
            ).alias(f"p{percentile}_seconds")
            for percentile in (50, 90, 99)
        ),
        (
            F.sum(when(lead_time <= DAY // SECOND, item_count).otherwise(0))
            / F.sum(item_count)
        ).alias("within_24h_share"),
    )


def match_review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, salt: str = "review"
) -> DataFrame:
    """Return a deterministic sample of each shop's matches for manual review, with weights for extrapolation."""
    matches = Inputs(spark, data_dir).matches.select(
        *ITEM_KEY, "order_number", "parcel_number"
    )
    population = materialize(matches.dropna(subset=ITEM_ID))
    weights = population.groupBy("shop_key").agg(
        (F.count("*") / least(F.count("*"), lit(size))).alias("weight")
    )
    sample_hash = sha2(concat_ws("|", lit(salt), *ITEM_KEY), 256)
    return lookup(
        top_n_per_key(population, ["shop_key"], [sample_hash], size, "sample_rank"),
        weights,
        ["shop_key"],
    )


def approx_parcel_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct parcels and orders per day, per week and overall.

    All estimates come from small daily HyperLogLog sketches stored at ``output``. Sketches are upserted for the
    days in ``parcels``; earlier days keep theirs and still count once their export files are no longer available.
    """
    # Hash first so that an empty tracking number is counted; the sketch would otherwise ignore it.
    parcel_hash = when(col("parcel_number").isNotNull(), xxhash64("parcel_number"))
    new_sketches = (
        Inputs(spark, data_dir)
        .parcels.groupBy(col("landed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("record_count"),
            hll_sketch_agg(parcel_hash, SKETCH_PRECISION).alias("parcels"),
            hll_sketch_agg("order_number", SKETCH_PRECISION).alias("orders"),
        )
    )
    sketch_table = KeyedTable(
        spark,
        output or new_scratch_path(spark, "daily_parcels"),
        DAILY_SKETCHES_SCHEMA,
        ["day"],
    )
    sketch_table.upsert(new_sketches)
    daily_sketches = sketch_table.read()

    def zero_if_null(count: Column) -> Column:
        return coalesce(count, lit(0))

    estimates = [
        zero_if_null(F.sum("record_count")).alias("record_count"),
        *(
            zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(
                f"approx_{name}"
            )
            for name in ("parcels", "orders")
        ),
    ]
    periods = explode(
        create_map(lit("day"), "day", lit("week"), week_start(col("day")))
    )
    per_period = daily_sketches.select(
        "*", periods.alias("grain", "period_start")
    ).groupBy("grain", "period_start")
    total = daily_sketches.agg(lit("total").alias("grain"), *estimates)
    return per_period.agg(*estimates).unionByName(total, allowMissingColumns=True)
