"""Forecast each shop's daily orders for the coming week."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    try_divide,
)

from shipmatch.operators.orders import PLACED_AT
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize

DEFAULT_FIRST_DAY = date(2026, 2, 23)
DAYS_PER_WEEK = 7
TREND_HALF_LIFE_DAYS = 56
SHARE_HALF_LIFE_DAYS = 28


def shop_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Return each enabled shop's forecast and actual orders for the seven days starting at ``first_day``.

    Daily volumes of small shops are too noisy to estimate weekly seasonality or a trend, so both are fitted to the
    total across shops, which is then allocated by shop share. Uses all history before ``first_day``, with exponential decay.
    """
    inputs = Inputs(spark, data_dir)
    day = col("day")
    headers_df = inputs.table("order_headers").withColumn(
        "day", datediff(col(PLACED_AT).cast("date"), lit(first_day))
    )
    orders_df = inputs.patterns.assign(headers_df.filter(day < DAYS_PER_WEEK))
    volumes_df = materialize(
        orders_df.groupBy("shop_key", "day").agg(
            count_distinct("orderid").alias("actual_orders")
        )
    )

    # Integer weights make the sum independent of row order, which keeps the forecast deterministic.
    recency_weight = ceil(1000 * F.pow(2, day / SHARE_HALF_LIFE_DAYS))
    history_df = volumes_df.filter(day < 0).withColumn(
        "weight", col("actual_orders") * recency_weight
    )
    total_weight = history_df.agg(F.sum("weight")).scalar()
    shares_df = history_df.groupBy("shop_key").agg(F.sum("weight").alias("weight"))
    shares_df = shares_df.select(
        "shop_key", try_divide("weight", total_weight).alias("share")
    )
    daily_totals = lit(forecast_week(history_df))

    shop_days_df = inputs.shops.select(
        "shop_key", posexplode(daily_totals).alias("day", "total")
    )
    joined_df = (
        shop_days_df.join(shares_df, "shop_key", "left")
        .join(volumes_df, ["shop_key", "day"], "left")
        .fillna(0)
    )
    return joined_df.select(
        "shop_key",
        date_add(lit(first_day), day).alias("forecast_date"),
        "actual_orders",
        (col("total") * col("share")).alias("forecast_orders"),
    )


def forecast_week(history_df: DataFrame) -> list[float]:
    """Forecast days 0 to 6 from the ``actual_orders`` of each ``day`` before 0, using weekday means and a shared trend.

    Day weights decay exponentially with age. Spark aggregates a history of any length to one row per weekday.
    """
    day = col("day")
    # Decimals make the sum independent of row order, which keeps the forecast deterministic.
    weighted_orders = (
        col("actual_orders") * F.pow(2, day / TREND_HALF_LIFE_DAYS)
    ).cast("decimal(27, 12)")
    weekday_rows = (
        history_df.groupBy(pmod(day, DAYS_PER_WEEK))
        .agg(F.sum(weighted_orders), F.sum(weighted_orders * day), F.min(day))
        .collect()
    )
    volume, first_moment = np.zeros((2, DAYS_PER_WEEK))
    for weekday, *sums, _ in weekday_rows:
        volume[weekday], first_moment[weekday] = sums

    # Days without orders have no row, but must still count as zero-volume days.
    days = np.arange(min((row[-1] for row in weekday_rows), default=-1), 0)
    weights = 2 ** (days / TREND_HALF_LIFE_DAYS)
    weekdays = days % DAYS_PER_WEEK
    if len(days) < DAYS_PER_WEEK:
        return [float(volume.sum() / weights.sum())] * DAYS_PER_WEEK
    weight_sums = np.bincount(weekdays, weights)
    level = volume / weight_sums
    mean_day = np.bincount(weekdays, weights * days) / weight_sums
    sum_of_squares = (
        level[weekdays] * weights * (days - mean_day[weekdays]) ** 2
    ).sum()
    growth_rate = (
        (first_moment - volume * mean_day).sum() / sum_of_squares
        if len(days) > DAYS_PER_WEEK and sum_of_squares
        else 0.0
    )
    return np.maximum(
        0, level * (1 + growth_rate * (np.arange(DAYS_PER_WEEK) - mean_day))
    ).tolist()
