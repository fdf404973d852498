"""Profile the key columns used for matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    min_by,
    spark_partition_id,
    struct,
    trim,
    when,
)

from shipmatch.operators.joins import union_by_name
from shipmatch.scratch import materialize
from shipmatch.session import use_small_tasks
from shipmatch.sources.tables import read_table

PROFILED_COLUMNS = {
    "order_headers": ["orderid", "winkel"],
    "order_lines": ["orderid", "order_orderitemid", "shipmentdetails_zipcode"],
    "parcels": ["parcel_number", "parcel_reference1", "recipient_zip"],
}
HEAVY_HITTER_COLUMNS = {
    "order_lines": ["shipmentdetails_zipcode"],
    "parcels": ["recipient_zip", "parcel_reference1"],
}
# Midpoint between the frequency that must be reported (0.5%) and the frequency that must not (0.25%).
HEAVY_HITTER_SHARE = 0.00375
# With this many counters, the sketch's count error is below 0.05% of the total number of values.
MAX_TRACKED_VALUES = 4096
NUM_MERGE_TASKS = 256


def _unpivot_columns(
    spark: SparkSession, data_dir: str, columns_by_table: dict[str, list[str]]
) -> DataFrame:
    return union_by_name(
        *(
            read_table(spark, data_dir, table)
            .withColumn("table_name", lit(table))
            .unpivot("table_name", names, "column_name", "value")
            for table, names in columns_by_table.items()
        )
    )


def match_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each key column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    group_cols = ["table_name", "column_name"]
    counts = (
        _unpivot_columns(spark, data_dir, PROFILED_COLUMNS)
        .groupBy(*group_cols, "value")
        .count()
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    column_structs = [
        struct(lit(table), lit(name))
        for table, names in PROFILED_COLUMNS.items()
        for name in names
    ]
    zero_counts = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*column_structs)), "id")
        .toDF(*group_cols, "count")
    )

    value, row_count = col("value"), col("count")
    trimmed = trim(value)

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    profile = (
        union_by_name(counts, zero_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count_if(value.isNull())).alias("null_count"),
            F.sum(row_count_if(trimmed == "")).alias("blank_count"),
            F.sum(row_count_if((trimmed != "") & (trimmed != value))).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-row_count, value))).alias(
                "top_value"
            ),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
    )
    num_values = sum(
        read_table(spark, data_dir, table).count() * len(names)
        for table, names in PROFILED_COLUMNS.items()
    )
    with use_small_tasks(spark, num_values):
        return materialize(profile)


def heavy_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: postcodes and references too frequent to identify anyone, such as depots and placeholders.

    Each task builds a frequent-items sketch per column, so no raw values are shuffled. Every value that makes up
    at least 0.5% of a column is reported, and none below 0.25%.
    """
    values = _unpivot_columns(spark, data_dir, HEAVY_HITTER_COLUMNS).dropna()
    # Merge in two stages so that no single task receives the sketches of all other tasks.
    partial_sketches = values.groupBy(
        "column_name", (spark_partition_id() % NUM_MERGE_TASKS).alias("merger")
    ).agg(
        expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES})").alias("sketch"),
        count("*").alias("count"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})"
    per_column = partial_sketches.groupBy("column_name").agg(
        expr(
            f"approx_top_k_estimate({merge_expr}, {int(2 / HEAVY_HITTER_SHARE)})"
        ).alias("frequent"),
        F.sum("count").alias("value_total"),
    )
    estimates = per_column.select(
        "column_name",
        inline("frequent").alias("key_value", "approx_count"),
        "value_total",
    )
    return estimates.filter(
        col("approx_count") >= HEAVY_HITTER_SHARE * col("value_total")
    )
