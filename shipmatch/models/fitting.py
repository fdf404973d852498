"""Shared helpers for training and persisting models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shipmatch.scratch import materialize
from shipmatch.sources.folders import Folder

NUM_HASHED_FEATURES = 2**14
MODEL_NAME = "model"


def is_held_out() -> Column:
    """Return whether an order is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return col("order_number") % 5 == 0


def bucketize(value: Column, bounds: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending ``bounds`` at or below the value, or -1 for null."""
    return coalesce(sum((value >= bound).cast("int") for bound in bounds), lit(-1))


def save_and_reload_model(model: PipelineModel, folder: Folder) -> PipelineModel:
    """Publish the model to the folder and return the reloaded copy."""
    with folder.publishing(MODEL_NAME) as path:
        model.save(path)
    return PipelineModel.load(f"{folder.path}/{MODEL_NAME}")


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on categorical features of bounded cardinality.

    Identical examples are pre-aggregated, so training iterates over one weighted row per category combination
    instead of the full dataset. A prior of one example per label keeps the fit defined for single-class data.
    """
    counts_df = train_df.groupBy(
        *feature_cols, col(label_col).cast("long").alias("id")
    ).count()
    prior_df = train_df.sparkSession.range(2, numPartitions=1).withColumn(
        "count", lit(1)
    )
    weighted_df = counts_df.unionByName(prior_df, allowMissingColumns=True)
    # A fixed summation order makes the fit bit-for-bit reproducible.
    weighted_df = materialize(
        weighted_df.repartition(1).sortWithinPartitions(*weighted_df.columns)
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="id", weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def with_probability(
    df: DataFrame, classifier: PipelineModel, output_col: str
) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    return classifier.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
