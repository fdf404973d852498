"""Compute token sets (hashed shingles) and prune those that share too few tokens with the corpus to have a match."""

import secrets
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from shipmatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    byte_lengths,
    iter_text_chunks,
    from_binary_array,
    mix64,
    parent_row_indices,
    concat_ranges,
    find_run_starts,
)
from shipmatch.llm.corpus import text_key, expand_struct
from shipmatch.llm.words import NON_WHITESPACE_MASK, TokenizedTexts
from shipmatch.operators.joins import union_by_name
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_BANDS = 6
CHUNK_BYTES = 4 << 20
TOKENS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 128
# Replaces the row index when a token occurs in multiple texts of a chunk.
MULTIPLE_ROWS_SENTINEL = np.iinfo(np.uint16).max
_HASH_MULTIPLIERS = mix64(np.arange(1, 2 * NUM_BANDS + 2, dtype=np.uint64)) | np.uint64(
    1
)


def compute_token_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. A text shorter than a shingle has one, or none if it has no words."""
    words = TokenizedTexts(texts, NON_WHITESPACE_MASK)
    # Zero-pad after each text so that a short text still fills one shingle.
    offsets = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(offsets, words.counts)] = words.hashes()
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for step in range(shingle_words):
        shingles *= _HASH_MULTIPLIERS[0]
        shingles += padded[step : step - shingle_words]
    tokens = mix64(shingles).view(np.int64)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_tokens = (
        np.sort(tokens[offset : offset + count])
        for offset, count in zip(offsets.tolist(), counts.tolist())
    )
    return [text_tokens[find_run_starts(text_tokens)] for text_tokens in sorted_tokens]


def token_set_column(shingle_words: int) -> Column:
    """Return the token set of the ``text`` column, serialized as one binary value."""

    def serialize_token_sets(texts: pa.Array) -> dict:
        return {
            "tokens": pa.array(
                [
                    token_set.tobytes()
                    for token_set in compute_token_sets(texts, shingle_words)
                ],
                pa.binary(),
            )
        }

    return apply_in_chunks(serialize_token_sets, "text", "tokens binary")[
        "tokens"
    ].alias("tokens")


def _hash_token_sets(token_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(token_set.tobytes()) for token_set in token_sets]


def _profile_texts(shingle_words: int, texts: pa.Array) -> dict:
    token_sets = compute_token_sets(texts, shingle_words)
    sizes = np.array([len(token_set) for token_set in token_sets])
    tokens = np.concatenate(token_sets).view(np.uint64)
    minhashes = np.zeros((len(token_sets), 2 * NUM_BANDS), np.uint64)
    for column, multiplier in enumerate(_HASH_MULTIPLIERS[1:]):
        minhashes[sizes > 0, column] = np.minimum.reduceat(
            tokens * multiplier, lengths_to_offsets(sizes)[:-1][sizes > 0]
        )
    bands = (mix64(minhashes[:, :NUM_BANDS]) + minhashes[:, NUM_BANDS:]).view(np.int64)
    return {
        "n_shingles": sizes,
        "digest": pa.array(_hash_token_sets(token_sets), pa.binary()),
        "bands": to_list_array(
            NUM_BANDS * np.arange(len(token_sets) + 1), bands.ravel()
        ),
    }


def profile_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the size, 128-bit ``digest`` and MinHash LSH ``bands`` of each row's token set."""
    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    profile = apply_in_chunks(partial(_profile_texts, shingle_words), "text", schema)
    return expand_struct(docs.select("doc_id", text_key(), "text"), profile).drop(
        "text"
    )


def _partition_tokens(
    shingle_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each chunk's distinct tokens into buckets, as 32-bit values with their source row index.

    A token is shuffled once per chunk, however many texts contain it; a token in multiple texts gets
    ``MULTIPLE_ROWS_SENTINEL`` as its row index. One output row per chunk carries the digests of its sets.
    """
    for texts in (
        chunk
        for batch in batches
        for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES)
    ):
        token_sets = compute_token_sets(texts, shingle_words)
        tokens = np.concatenate(token_sets)
        rows = parent_row_indices([len(token_set) for token_set in token_sets]).astype(
            np.uint16
        )
        order = np.argsort(tokens)
        starts = find_run_starts(tokens[order])
        rows[order[starts[np.diff(starts, append=len(order)) > 1]]] = (
            MULTIPLE_ROWS_SENTINEL
        )
        distinct_indices = order[starts]
        buckets, distinct_indices = np.divmod(
            np.sort(
                (tokens[distinct_indices] >> 32) % n_buckets << 32 | distinct_indices
            ),
            1 << 32,
        )
        if len(starts := find_run_starts(buckets)):
            offsets = np.append(starts, len(distinct_indices))
            digests = [None] * len(starts)
            digests[tokens[0] % len(starts)] = _hash_token_sets(token_sets)
            columns = {
                "bucket": buckets[starts],
                # Use a random id: a retried task may chunk differently, and rows from different attempts must not mix.
                "chunk": pa.repeat(secrets.token_bytes(12), len(starts)),
                "tokens": to_binary_array(
                    offsets, tokens[distinct_indices].astype(np.int32)
                ),
                "rows": to_binary_array(offsets, rows[distinct_indices]),
                "digests": pa.array(digests),
            }
            yield pa.record_batch(columns)


def _keep_singleton_tokens(bucket: pa.Table) -> pa.Table:
    """Filter each chunk's ``rows`` to those of tokens that occur only once in the bucket."""
    tokens = from_binary_array(bucket["tokens"], np.int32)
    rows = from_binary_array(bucket["rows"], np.uint16)
    sorted_keys = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
    starts = find_run_starts(sorted_keys >> 32)
    is_singleton = np.zeros(len(tokens), bool)
    is_singleton[
        sorted_keys[starts[np.diff(starts, append=len(tokens)) == 1]] & 0xFFFFFFFF
    ] = True
    is_singleton &= rows != MULTIPLE_ROWS_SENTINEL
    offsets = lengths_to_offsets(is_singleton)[
        lengths_to_offsets(byte_lengths(bucket["rows"]) // rows.itemsize)
    ]
    return bucket.select(["chunk", "digests"]).append_column(
        "rows", to_binary_array(offsets, rows[is_singleton])
    )


def _count_singleton_tokens(chunk: pa.Table) -> pa.Table:
    digests = chunk["digests"].combine_chunks().flatten()
    counts = np.bincount(
        from_binary_array(chunk["rows"], np.uint16), minlength=len(digests)
    )
    return pa.table({"digest": digests, "n_lone": counts[: len(digests)]})


def filter_candidate_sets(
    docs: DataFrame, profiles: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the profile with the smallest ``doc_id`` for each distinct set that may match another set.

    A set must share at least ``percent`` percent of its tokens with any match. It is therefore pruned if more than
    ``100 - percent`` percent of its tokens occur nowhere else in the corpus. Hash collisions only add candidates.
    """
    total_tokens = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    partition_tokens = partial(
        _partition_tokens,
        shingle_words,
        max(MIN_BUCKETS, total_tokens // TOKENS_PER_BUCKET),
    )
    singleton_counts = (
        docs.select("text")
        .mapInArrow(
            partition_tokens,
            "bucket bigint, chunk binary, tokens binary, rows binary, digests array<binary>",
        )
        .groupBy("bucket")
        .applyInArrow(
            _keep_singleton_tokens, "chunk binary, digests array<binary>, rows binary"
        )
        .groupBy("chunk")
        .applyInArrow(_count_singleton_tokens, "digest binary, n_lone bigint")
    )
    valid_profiles = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
    packed = valid_profiles.select(
        "digest", struct("doc_id", "text_key", "n_shingles", "bands").alias("profile")
    )
    by_digest = union_by_name(packed, singleton_counts).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("profile").alias("first"), F.max("n_lone").alias("n_lone")
    )
    is_candidate = 100 * coalesce("n_lone", lit(0)) <= (100 - percent) * col(
        "first.n_shingles"
    )
    return distinct_sets.filter(is_candidate).select("first.*")
