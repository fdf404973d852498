"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import concat, lit

from shipmatch.llm.jaccard.join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows, count_shuffled_rows


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_clusters(docs, shingle_size, threshold_percent):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in doc_shingles if entry[0] is not None and entry[1]], 2
    ):
        if clusters[left_id] is not clusters[right_id] and 100 * len(
            left & right
        ) >= threshold_percent * len(left | right):
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return sorted(
        (
            (doc_id, len(shingle_set), min(clusters[doc_id]))
            for doc_id, shingle_set in doc_shingles
        ),
        key=repr,
    )


def make_near_duplicate_corpus(rng):
    """Build a corpus with near-threshold clusters, a chain of overlapping texts, a shared passage and low-vocabulary texts."""
    texts = [*EDGE_CASE_TEXTS * 2, "a b", "A\tB\n", "a b c", "é", "É"]
    for base_text in (
        random_text(rng, num_sentences) for num_sentences in (4, 8, 8, 15)
    ):
        texts += [edited(rng, base_text, rng.randrange(1, 5)) for _ in range(35)]
    chain_words = words(rng, 300)
    shared_passage = random_text(rng, 5)
    long_text = random_text(rng, 900)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 7)]
    texts += [
        " ".join([shared_passage, *words(rng, rng.randrange(6, 25))]) for _ in range(40)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(4, 50))) for _ in range(60)]
    texts += [long_text, edited(rng, long_text, 250), edited(rng, long_text, 400)]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *docs,
        docs[30],
        (docs[40][0], docs[100][1]),
        (None, docs[50][1]),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "piece_sets"), [(5, 75, 1024), (5, 75, 3), (2, 90, 8)]
)
def test_clusters_match_brute_force(spark, size, percent, piece_sets):
    docs = make_near_duplicate_corpus(random.Random(piece_sets))
    df = with_conflicting_columns(
        make_corpus_df(spark, "documents", docs),
        "n_shingles",
        "text_key",
        "group",
        "root",
    )
    result = cluster_near_duplicates(df, size, percent, piece_sets)
    assert sorted(rows(result.drop("text_key")), key=repr) == brute_force_clusters(
        docs, size, percent
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    docs = sorted(make_near_duplicate_corpus(random.Random(5))[:-4])
    first_id_by_set = {}
    expected = []
    for doc_id, shingle_set in (
        (doc_id, frozenset(shingles(text, 5))) for doc_id, text in docs
    ):
        if shingle_set and first_id_by_set.setdefault(shingle_set, doc_id) != doc_id:
            expected.append(
                (
                    doc_id,
                    first_id_by_set[shingle_set],
                    len(shingle_set),
                    len(shingle_set),
                )
            )
    for (left, left_id), (right, right_id) in combinations(first_id_by_set.items(), 2):
        if 4 * len(left & right) >= 3 * len(left | right):
            expected.append((right_id, left_id, len(left & right), len(left | right)))
    assert rows(
        find_similar_pairs(make_corpus_df(spark, "documents", docs), piece_sets=5)
    ) == sorted(expected)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    def make_text(start, shingle_count):
        return " ".join(map(str, range(start, start + shingle_count + 4)))

    docs = [
        (2, make_text(0, 100)),
        *[(1, make_text(0, 75))] * 2,
        (3, make_text(200, 100)),
        (4, make_text(200, 74)),
    ]
    docs += [(5, ""), (6, ""), (None, "x"), (None, "x")]
    df = with_conflicting_columns(
        make_corpus_df(spark, "documents", docs), "row", "identity"
    )
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        1,
        3,
        4,
        5,
        6,
        None,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, "documents", [])).isEmpty()


def test_large_cluster_is_connected_without_comparing_all_block_pairs(spark):
    num_docs = 12_000
    text = random_text(random.Random(4), 4)
    actual = []
    docs = (
        spark.range(num_docs)
        .select("id", concat(lit(text), "id"))
        .toDF("doc_id", "text")
    )
    num_shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(cluster_near_duplicates(docs, piece_sets=12).collect()),
    )
    assert [row.component_id for row in actual] == [0] * num_docs
    assert num_shuffled_rows < (num_docs // 12) ** 2 // 2
