"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The classifier uses only the text and is trained on a bounded sample of the labeled documents. The thresholds are
then calibrated in Spark on all labeled documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shipmatch.llm.arrays import apply_in_chunks
from shipmatch.llm.corpus import read_corpus, text_key, expand_struct, exclude_documents
from shipmatch.llm.text_cnn import TextCnn, train
from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize

SAMPLE_ROWS = 3000
SAMPLE_BYTES = 24 << 20
NUM_FOLDS = 5
SCORE_STEPS = 100
DEFAULT_THRESHOLD_STEP = 50
# Threshold search range, in score steps, and the minimum examples per label needed to calibrate a language.
LOWEST_STEP, HIGHEST_STEP = 20, 80
MIN_EXAMPLES = 20


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCnn:
    """Train on deduplicated, untruncated texts, capped at ``sample_rows`` rows and ``sample_bytes`` bytes per label.

    Sampling is based on a hash of the text, so it is independent of row order. Null texts and labels other than 0
    and 1 are ignored. A document or text with conflicting labels is treated as toxic.
    """
    sizes_df = docs.filter("text IS NOT NULL").select(
        "doc_id", text_key(), octet_length("text").alias("size")
    )
    labeled_df = sizes_df.join(_deduplicate_labels(labels), "doc_id")
    deduplicated_df = materialize(
        labeled_df.groupBy("text_key", "size").agg(F.max("label").alias("label"))
    )
    eligible_df = deduplicated_df.filter(col("size") <= sample_bytes)
    clean_df, toxic_df = (
        eligible_df.filter(col("label") == label).orderBy("text_key").limit(sample_rows)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("text_key")
    )
    sample_keys_df = (
        clean_df.union(toxic_df)
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= sample_bytes)
    )
    sample_df = docs.select(text_key(), "text").join(
        broadcast(sample_keys_df.select("text_key", "label")), "text_key"
    )
    table = (
        sample_df.distinct()
        .withColumn("order", xxhash64("text_key"))
        .toArrow()
        .sort_by("order")
    )
    return train(table["text"].combine_chunks(), np.asarray(table["label"]))


def with_scores(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace the ``score`` column (0 to 1), computed on the full text. Null text is scored as empty."""

    def score_texts(texts: pa.Array) -> dict:
        return {"score": model.scores(texts)}

    return expand_struct(docs, apply_in_chunks(score_texts, "text", "score double"))


def fit_language_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 on all labeled rows for each ``lang``, breaking ties toward 0.5.

    Languages with fewer than ``MIN_EXAMPLES`` rows of either label are omitted.
    """
    labeled_df = scored_df.select("doc_id", "lang", "score").join(
        _deduplicate_labels(labels), "doc_id"
    )
    histogram_df = labeled_df.groupBy(
        "lang", "label", floor(col("score") * SCORE_STEPS).alias("bin")
    ).count()
    candidates_df = histogram_df.withColumn(
        "step", explode(sequence(lit(LOWEST_STEP), lit(HIGHEST_STEP)))
    )

    def count_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    metrics_df = candidates_df.groupBy("lang", "step").agg(
        try_divide(
            2 * count_where("label = 1 AND bin >= step"),
            count_where("label = 1") + count_where("bin >= step"),
        ).alias("f1"),
        least(count_where("label = 0"), count_where("label = 1")).alias("examples"),
    )
    best_step = max_by(
        "step", struct("f1", -F.abs(col("step") - DEFAULT_THRESHOLD_STEP), "step")
    )
    eligible_df = metrics_df.filter(col("examples") >= MIN_EXAMPLES)
    return eligible_df.groupBy("lang").agg((best_step / SCORE_STEPS).alias("threshold"))


def assess_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return each row's ``score``, its language's ``threshold``, and a ``toxic`` flag (``score >= threshold``).

    If no ``model`` is given, one is trained on the labeled rows of ``docs``; with no labels, it flags nothing.
    Null and empty texts are scored as texts with no words. A null language is treated as its own language, and
    languages with too few labels fall back to a threshold of 0.5. Duplicate rows and rows with a null id are
    scored normally. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    model = model or fit_classifier(docs, labels)
    scored_df = materialize(
        with_scores(docs.select("doc_id", "lang", text_key(), "text"), model).drop(
            "text"
        )
    )
    joined_df = lookup(scored_df, fit_language_thresholds(scored_df, labels), ["lang"])
    joined_df = joined_df.fillna(DEFAULT_THRESHOLD_STEP / SCORE_STEPS, "threshold")
    return joined_df.withColumn("toxic", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Filter out toxic documents, preserving the input columns."""
    return exclude_documents(
        docs, assess_toxicity(docs, labels, model).filter("toxic"), ["doc_id", "lang"]
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, its ``predicted`` label at 0.5, and the decision at its language's threshold."""
    assessed_df = assess_toxicity(
        read_corpus(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return assessed_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        col("toxic").alias("rejected"),
    )
