"""Corpus pipeline: quality filtering, toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)`` and takes the previous stage's output. The four filters
preserve the input schema. Null, empty and short texts are dropped in the first stage, and duplicate rows in the
third. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from shipmatch.llm.bpe import RANKS_FILE, Vocabulary, encode_and_decode, read_ranks
from shipmatch.llm.corpus import read_corpus, resolve_tokenizer_path
from shipmatch.llm.decontamination import drop_contaminated
from shipmatch.llm.jaccard.join import drop_near_duplicates
from shipmatch.llm.quality import drop_low_quality
from shipmatch.llm.toxicity import drop_toxic, fit_classifier, read_training_labels
from shipmatch.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and are likely high quality according to the rule votes."""
    return drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold. The classifier is trained on the raw documents."""
    labels = read_training_labels(spark, sf_dir)
    return drop_toxic(
        docs, labels, fit_classifier(read_corpus(spark, sf_dir, "documents"), labels)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes_to_text``, replacing any existing columns with those names."""
    vocabulary = Vocabulary(read_ranks(resolve_tokenizer_path(RANKS_FILE)))
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decodes_to_text": is_lossless,
    }
    return (
        encode_and_decode(docs, vocabulary).withColumns(summary_columns).drop("decoded")
    )


FILTER_STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages, materializing each result to a new Parquet directory under ``output`` and reading it back."""
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in FILTER_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output}/{name}")
    return docs
