"""Access to corpus tables and tokenizer files, and helpers shared by the document operators."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, xxhash64

from shipmatch.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MAX_BROADCAST_ROWS = 200_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    Using a generator stops the optimizer from inlining an expensive expression into downstream filters and projections.
    """
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def text_key() -> Column:
    """Return a hash of ``text``, used with ``doc_id`` to distinguish rows with duplicate or null IDs."""
    return xxhash64("text").alias("text_key")


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows. Larger ones use a shuffle join.

    This triggers a count and ignores row size, so the input should have only a few small columns.
    """
    return (
        broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df
    )


def exclude_documents(
    docs_df: DataFrame, rejected_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Anti-join the documents against ``rejected_df`` on ``keys`` and ``text_key``, preserving all their columns."""
    rejected_keys_df = materialize(
        rejected_df.select(F.struct(*keys, "text_key").alias("identity")).distinct()
    )
    join_key = F.struct(*(docs_df[key] for key in keys), text_key())
    return docs_df.join(
        broadcast_if_small(rejected_keys_df),
        join_key == rejected_keys_df["identity"],
        "left_anti",
    )
