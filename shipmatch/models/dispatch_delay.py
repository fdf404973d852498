"""Predict the delay between an order and its first parcel."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    lit,
    log1p,
    lower,
    pmod,
    substring_index,
    weekday,
    when,
)

from shipmatch.functions.times import DAY, HOUR, to_micros
from shipmatch.models.fitting import is_held_out, save_and_reload_model
from shipmatch.operators.joins import lookup, union_by_name
from shipmatch.operators.matching import filter_valid_references
from shipmatch.operators.orders import PLACED_AT, filter_numbered_orders
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.folders import Folder
from shipmatch.sources.store import RunTable

EFFECTS_SCHEMA = "kind string, trait string, effect double"
FEATURES = ["storefront", "product_family", "line_count", "weekday", "hour"]
# Target encoding smoothing: the effect of a category with this many orders is shrunk by half.
SMOOTHING_WEIGHT = 10


def dispatch_delay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the hours to the first parcel for orders without one and for a 20% holdout of the rest.

    An order far past its prediction is more likely to have an unmatched parcel than a slow one. Storefronts and
    product families are target-encoded, so their cardinality is not limited. A regression tree is then fitted
    to the log of the delay, which targets the typical order rather than the long tail.
    The encodings and the model are saved to ``output``.
    """
    inputs = Inputs(spark, data_dir)
    folder = Folder(spark, output or new_scratch_path(spark, "dispatch_delay"))
    headers_df = filter_numbered_orders(
        inputs.table("order_headers").dropna(subset=PLACED_AT)
    )
    lines_df = filter_numbered_orders(inputs.lines)
    orders_df = materialize(
        _orders(headers_df, lines_df, filter_valid_references(inputs.parcels))
    )
    categories_df = materialize(_extract_order_categories(headers_df, lines_df))

    is_train = col("subset") == "train"
    effects_df = RunTable(spark, f"{folder.path}/effects", EFFECTS_SCHEMA).add(
        _fit_target_encoding(categories_df, orders_df.filter(is_train))
    )
    # Take the maximum effect, since an order's delay is determined by its slowest product.
    max_effects = lookup(categories_df, effects_df, ["kind", "trait"]).groupBy(
        "order_number"
    )
    max_effects = max_effects.agg(
        *(
            F.max(when(col("kind") == feature, col("effect"))).alias(feature)
            for feature in FEATURES[:2]
        )
    )
    features_df = materialize(
        orders_df.join(max_effects, "order_number", "left").fillna(0, FEATURES)
    )

    predictions_df = save_and_reload_model(
        _fit(features_df.filter(is_train)), folder
    ).transform(features_df.filter(~is_train))
    return predictions_df.select(
        "order_number",
        "subset",
        "actual_hours",
        expm1("prediction").alias("predicted_hours"),
    )


def _orders(
    headers_df: DataFrame, lines_df: DataFrame, parcels_df: DataFrame
) -> DataFrame:
    combined_df = union_by_name(
        headers_df.select("order_number", PLACED_AT),
        lines_df.select("order_number", lit(1).alias("line")),
        parcels_df.select("order_number", "landed_at"),
    )
    orders_df = combined_df.groupBy("order_number").agg(
        F.min(PLACED_AT).alias(PLACED_AT),
        count("line").alias("line_count"),
        F.min("landed_at").alias("landed_at"),
    )
    hours = col("actual_hours")
    delays_df = orders_df.dropna(subset=PLACED_AT).withColumn(
        "actual_hours", (to_micros("landed_at") - to_micros(PLACED_AT)) / HOUR
    )
    return delays_df.filter(hours.isNull() | (hours >= 0)).select(
        "order_number",
        when(hours.isNull(), "waiting")
        .when(is_held_out(), "test")
        .otherwise("train")
        .alias("subset"),
        hours,
        log1p(hours).alias("label"),
        "line_count",
        weekday(col(PLACED_AT).cast("date")).alias("weekday"),
        (pmod(to_micros(PLACED_AT), lit(DAY)) / HOUR).alias("hour"),
    )


def _extract_order_categories(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each order's storefronts and product families. The family is the prefix of the seller's product code."""
    storefronts_df = headers_df.select(
        "order_number", lit("storefront"), lower("winkel")
    )
    families_df = lines_df.select(
        "order_number",
        lit("product_family"),
        substring_index("order_offerreference", "-", 1),
    )
    return (
        storefronts_df.union(families_df)
        .toDF("order_number", "kind", "trait")
        .distinct()
    )


def _fit_target_encoding(categories_df: DataFrame, train_df: DataFrame) -> DataFrame:
    global_mean = train_df.agg(avg("label")).first()[0] or 0.0
    labelled_df = lookup(
        categories_df,
        train_df.select("order_number", "label"),
        ["order_number"],
        "inner",
    )
    effect = F.sum(col("label") - global_mean) / (count("*") + SMOOTHING_WEIGHT)
    return labelled_df.groupBy("kind", "trait").agg(F.round(effect, 6).alias("effect"))


def _fit(train_df: DataFrame) -> PipelineModel:
    # Add one synthetic order with a 24-hour delay as a prior, so the tree can be fitted before any parcel exists.
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        log1p(lit(24)).alias("label")
    )
    tree = DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=30, seed=0)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]
    )
    return pipeline.fit(union_by_name(train_df, prior_df).fillna(0, FEATURES))
