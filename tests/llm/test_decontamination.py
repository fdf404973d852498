"""Tests for Wu-Manber benchmark decontamination, using a brute-force n-gram search as the reference."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from shipmatch.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_passages,
)
from shipmatch.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
        len(hit_positions),
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 1500], ids=["one pass", "several passes"]
)
def test_hits_match_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    items = [(item_id, random_text(rng, 3)) for item_id in range(20)]
    passages = [text for _, text in items]
    items += [
        (20, "ONE"),
        (21, "Ünï code É"),
        (22, "x " * 14),
        (3, "lo pi"),
        (None, "su ja ob"),
        (23, None),
        (24, "?"),
    ]
    items += [items[0], (25, passages[1])]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 12,
        "x " * 700,
        " ".join(passages[:3]).upper(),
        random_text(rng, 3000) + passages[1],
    ]
    texts += [
        f"{random_text(rng, n)}\n{edited(rng, rng.choice(passages), n % 3)}"
        for n in range(60)
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, "documents", [*enumerate(texts), *[(None, "one")] * 2]),
        "n_hit",
        "ITEM_IDS",
    )

    actual = find_benchmark_passages(
        docs, make_corpus_df(spark, "benchmark", items), shard_bytes=shard_bytes
    ).collect()
    assert len(actual) == len(texts) + 2
    for row in actual:
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.stop)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.n_hit,
            row.contaminated,
        ) == brute_force_contamination(row.text, items)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = (
        make_corpus_df(spark, "documents", [(1, "a b"), (2, "c d"), (3, "e")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result = find_benchmark_passages(
        docs, make_corpus_df(spark, "benchmark", [(1, "b c"), (2, "d"), (3, "e")])
    )
    assert rows(result, "doc_id", "hit_spans") == [
        (1, []),
        (2, [(1, 2)]),
        (3, [(0, 1)]),
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hash_bytes",
        lambda _, starts, lengths: lengths.astype("uint64"),
    )
    assert (
        len(set(TokenizedTexts(pa.array(["ab cd"]), ALPHANUMERIC_MASK).hashes())) == 1
    )
    docs = make_corpus_df(spark, "documents", [(1, "ab cd"), (2, "ab ce")])
    result = find_benchmark_passages(
        docs, make_corpus_df(spark, "benchmark", [(1, "ab cd")])
    )
    assert rows(result, "doc_id", "n_hit") == [(1, 2), (2, 0)]


def test_five_percent_threshold_is_inclusive_and_ids_sort_as_strings(spark, tmp_path):
    docs = [(1, "a b " + "w " * 38), (2, "a b " + "w " * 39), (3, None)]
    result = benchmark_contamination(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(9, "a"), (10, "b")])
    )
    both_ids_digest, empty_digest = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")
    )
    assert rows(result) == [
        (1, 40, 2, 2, both_ids_digest, True),
        (2, 41, 2, 2, both_ids_digest, False),
        (3, 0, 0, 0, empty_digest, False),
    ]


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        make_corpus_df(spark, "documents", [(1, "a"), (1, "b"), (None, None)]),
        "contaminated",
        "document",
    )
    clean_docs = drop_contaminated(docs, make_corpus_df(spark, "benchmark", [(1, "a")]))
    assert clean_docs.columns == docs.columns and rows(
        clean_docs, "text", "contaminated"
    ) == [("b", "extra"), (None, "extra")]
    assert drop_contaminated(docs, make_corpus_df(spark, "benchmark", [])).count() == 3
    assert drop_contaminated(
        docs.limit(0), make_corpus_df(spark, "benchmark", [(1, "a")])
    ).isEmpty()
