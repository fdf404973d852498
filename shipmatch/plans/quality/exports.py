"""Data quality checks on carrier exports: schema drift, duplicate files, bad records and reused tracking numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from shipmatch.functions.delimited import first_non_blank_line
from shipmatch.operators.exports import (
    EXPORT_COLUMNS,
    filter_export_files,
    with_record_count,
)
from shipmatch.operators.matching import filter_valid_references
from shipmatch.operators.overlap import find_overlapping_sets
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.sources.tables import read_table

Z_SCORE_THRESHOLD = 4


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header with its missing columns and when it was seen, to detect changed export settings."""
    files = with_record_count(
        filter_export_files(read_table(spark, data_dir, "export_files"))
    )
    layouts = files.groupBy(
        replace(first_non_blank_line(col("content")), lit('"')).alias("layout")
    ).agg(
        count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    missing = array_except(lit(list(EXPORT_COLUMNS)), split("layout", ";"))
    validation_cols = (size(missing) == 0).alias("usable"), array_join(
        missing, ","
    ).alias("missing_columns")
    return layouts.select("layout", *validation_cols, *layouts.columns[1:])


def export_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of files that share at least half of their tracking numbers and are likely duplicate deliveries."""
    tracking_numbers = (
        read_table(spark, data_dir, "parcels")
        .select("source_file", "parcel_number")
        .dropna()
    )
    pairs = find_overlapping_sets(tracking_numbers.toDF("set", "member"))
    file_structs = [
        struct(col(f"set_{side}").alias("file"), col(f"size_{side}").alias("size"))
        for side in "ab"
    ]
    first = least(*file_structs)
    second = greatest(*file_structs)
    return pairs.select(
        first["file"].alias("file_a"),
        second["file"].alias("file_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "jaccard"
        ),
    )


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per file, and flag files whose invalid reference count is a high z-score outlier."""
    row_count = col("count")

    def count_nulls(column: str) -> Column:
        return F.sum(when(col(column).isNull(), row_count).otherwise(0))

    record_counts = (
        Inputs(spark, data_dir)
        .parcels.groupBy("source_file", *EXPORT_COLUMNS, "order_number")
        .count()
    )
    file_stats = materialize(
        record_counts.groupBy("source_file").agg(
            F.sum(row_count).alias("record_count"),
            count_nulls("order_number").alias("invalid_references"),
            count_nulls("parcel_number").alias("missing_numbers"),
            count_nulls("recipient_zip").alias("missing_postcodes"),
            F.sum(row_count - 1).alias("repeated_records"),
        )
    )
    invalid_rate = (
        file_stats.agg(F.sum("invalid_references") / F.sum("record_count")).first()[0]
        or 0.0
    )
    expected = col("record_count") * invalid_rate
    z_score = try_divide(
        col("invalid_references") - expected, sqrt(expected * (1 - invalid_rate))
    )
    return file_stats.withColumns(
        {
            "z_score": z_score,
            "suspect": coalesce(z_score > Z_SCORE_THRESHOLD, lit(False)),
        }
    )


def tracking_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracking numbers used for several orders or postcodes, which could expose another buyer's parcel."""
    parcels = filter_valid_references(Inputs(spark, data_dir).parcels).dropna(
        subset="parcel_number"
    )
    usage_stats = parcels.groupBy("parcel_number").agg(
        count_distinct("order_number").alias("order_count"),
        count_distinct("postcode").alias("postcode_count"),
        count("*").alias("record_count"),
        F.min("order_number").alias("min_order_number"),
        F.max("order_number").alias("max_order_number"),
    )
    conflict = when(col("postcode_count") > 1, "postcodes_differ").when(
        col("order_count") > 1, "packed_together"
    )
    return usage_stats.withColumn("conflict", conflict).dropna(subset="conflict")
