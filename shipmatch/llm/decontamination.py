"""Detect benchmark passages in documents using Wu-Manber multi-pattern search (Wu and Manber, 1994).

The search operates on words, and the patterns are the benchmark's windows (word n-grams). The block of words ending
at each position determines how far the search can shift. When the shift is zero, the block's hash selects a bucket of
windows, the prefix hash filters that bucket, and the remaining candidates are compared with the text byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shipmatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    mix64,
    concat_ranges,
    find_run_starts,
)
from shipmatch.llm.corpus import read_corpus, expand_struct
from shipmatch.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from shipmatch.scratch import materialize
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 8 << 20
LANE_WORDS = 256
SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
SEARCH_RESULT_SCHEMA = (
    f"n_words bigint, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)


class WindowTable:
    """The Wu-Manber shift table and suffix buckets for benchmark windows of a single length."""

    def __init__(self, items: TokenizedTexts, starts: np.ndarray, length: int):
        self.items = items
        self.length = length
        self.block = min(3, (length + 1) // 2)
        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << max(16, (8 * len(starts)).bit_length()), min(max_shift, 255), np.uint8
        )
        for shift in reversed(range(min(max_shift, 255))):
            self.shifts[self._slots(items, starts + length - self.block - shift)] = (
                shift
            )
        keys = self._keys(items, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts = starts[order]

    def _block_hashes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes(starts)
        for offset in range(1, self.block):
            hashes = mix64(hashes) + words.hashes(starts + offset)
        return hashes

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts) & np.uint64(len(self.shifts) - 1)

    def _keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash into the high bits and the prefix hash into the low bits, so keys sort into buckets."""
        half_bits = np.uint64(32)
        suffix_hashes = self._block_hashes(words, starts + self.length - self.block)
        return (
            suffix_hashes << half_bits | self._block_hashes(words, starts) >> half_bits
        )

    def _unskipped(self, words: TokenizedTexts) -> np.ndarray:
        """Return candidate window starts. The text is split into lanes whose cursors advance in one vectorized step."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, max(n_positions, 0), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        starts = np.concatenate(candidates)
        return starts[words.text_of(starts) == words.text_of(starts + self.length - 1)]

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return a three-row array with the start word, exclusive stop word and item index of each match."""
        text_starts = self._unskipped(words)
        keys = self._keys(words, text_starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        text_starts = np.repeat(text_starts, bucket_sizes)
        pattern_starts = self.firsts[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_equal = pc.equal(
                words.spelled(text_starts + offset),
                self.items.spelled(pattern_starts + offset),
            )
            match_mask = is_equal.to_numpy(zero_copy_only=False)
            text_starts = text_starts[match_mask]
            pattern_starts = pattern_starts[match_mask]
        return np.stack(
            [text_starts, text_starts + self.length, self.items.text_of(pattern_starts)]
        )


def _build_window_tables(texts: list[str], window_words: int) -> list[WindowTable]:
    """Build one table per window length, so that a few short items do not reduce the shift for all patterns."""
    items = TokenizedTexts(pa.array(texts, pa.large_string()), ALPHANUMERIC_MASK)
    lengths = np.minimum(items.counts, window_words)
    return [
        WindowTable(
            items,
            concat_ranges(
                items.bounds[:-1][length_mask], items.counts[length_mask] - length + 1
            ),
            length,
        )
        for length in range(1, window_words + 1)
        if (length_mask := lengths == length).any()
    ]


def _search_texts(
    tables: list[WindowTable], item_ids: pa.Array, texts: pa.Array
) -> dict:
    words = TokenizedTexts(texts, ALPHANUMERIC_MASK)
    starts, stops, item_indices = np.hstack(
        [np.empty((3, 0), np.int64), *(table.occurrences(words) for table in tables)]
    )

    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        stops, minlength=len(words) + 1
    )
    hit_positions = np.flatnonzero(coverage_deltas.cumsum())
    hit_rows = words.text_of(hit_positions)
    run_starts = find_run_starts(
        hit_positions + hit_rows - np.arange(len(hit_positions))
    )
    span_starts = hit_positions[run_starts] - words.bounds[hit_rows[run_starts]]
    spans = pa.record_batch(
        {
            "start": span_starts,
            "stop": span_starts + np.diff(run_starts, append=len(hit_positions)),
        }
    ).to_struct_array()

    item_rows, item_indices = np.divmod(
        np.unique(words.text_of(starts) << 32 | item_indices), 1 << 32
    )
    return {
        "n_words": words.counts,
        "hit_spans": to_list_array(
            lengths_to_offsets(np.bincount(hit_rows[run_starts], minlength=len(texts))),
            spans,
        ),
        "item_ids": to_list_array(
            lengths_to_offsets(np.bincount(item_rows, minlength=len(texts))),
            item_ids.take(item_indices),
        ),
    }


def _iter_benchmark_shards(
    benchmark_df: DataFrame, shard_bytes: int
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield item IDs and texts in shards small enough to send to every task. Always yields at least one shard."""
    ids, texts, total_bytes = [], [], 0
    items_df = (
        benchmark_df.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    for item_id, text, text_bytes in items_df.select(
        "*", octet_length("text")
    ).toLocalIterator():
        if texts and total_bytes + text_bytes > shard_bytes:
            yield ids, texts
            ids, texts, total_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        total_bytes += text_bytes
    yield ids, texts


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span.withField(
            "stop", greatest(last_span["stop"], span["stop"])
        )
        merged_acc = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span["start"] <= last_span["stop"], merged_acc).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(SPANS_SCHEMA), merge_or_append)


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. A hit is a word inside a matched window.

    Every row keeps its columns and gains the following, replacing any with the same name: ``n_words``;
    ``hit_spans``, the runs of hits as zero-based positions with ``stop`` exclusive; ``item_ids``, deduplicated and
    sorted as strings; ``n_hit``; and ``contaminated``, true if there is at least one hit and at least
    ``threshold_percent`` percent of the words are hits.

    Null or empty texts in either table have no words, and long texts are never truncated. Duplicate documents are
    preserved. Items that share an ID count once; items with a null ID produce hits but are omitted from ``item_ids``.
    An empty benchmark produces no hits.

    The documents are never shuffled. A benchmark larger than ``shard_bytes`` is processed in multiple passes.
    """
    for shard_index, (ids, texts) in enumerate(
        _iter_benchmark_shards(benchmark_df, shard_bytes)
    ):
        matches = apply_in_chunks(
            partial(
                _search_texts,
                _build_window_tables(texts, window_words),
                pa.array(ids, pa.string()),
            ),
            "text",
            SEARCH_RESULT_SCHEMA,
        )
        if shard_index == 0:
            docs_df = expand_struct(docs_df, matches)
        else:
            spans = concat("hit_spans", matches["hit_spans"])
            item_ids = concat("item_ids", matches["item_ids"])
            docs_df = materialize(docs_df).withColumns(
                {"hit_spans": _merge_spans(spans), "item_ids": item_ids}
            )

    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    distinct_item_ids = sort_array(array_distinct(array_compact("item_ids")))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    return docs_df.withColumns(
        {"item_ids": distinct_item_ids, "n_hit": n_hit}
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Filter out contaminated documents, preserving the input columns."""
    wrapped_df = docs_df.select(struct("*").alias("document"), "text")
    return (
        find_benchmark_passages(wrapped_df, benchmark_df)
        .filter("NOT contaminated")
        .select("document.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hit count, the count and digest of its matched items, and its contamination flag."""
    docs_df, benchmark_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
