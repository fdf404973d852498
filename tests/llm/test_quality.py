"""Check base quality counts against reference SQL, and the label model against known accuracies and labels."""

import random

import numpy as np
import pytest

from shipmatch.definitions import definition
from shipmatch.llm.corpus import read_corpus
from shipmatch.llm.quality import (
    BAD,
    GOOD,
    QUALITY_RULES,
    QualityRule,
    assess_quality,
    document_quality,
    drop_low_quality,
    fit_label_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_equals_sql, rows


def test_base_counts_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "a ", "b ", "A ", "\n", "\n", "\r\n", "\t", " ", "#|", "😀"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", random_text(rng, 20_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    texts += [
        " ".join([*map(str, range(n_unique)), *"x" * n_repeated])
        for n_unique, n_repeated in ((49, 0), (50, 0), (30, 30), (30, 31))
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), (None, "x"), (None, "x")]
    )
    assert_equals_sql(
        document_quality(spark, data_dir).drop("kept", "quality"),
        data_dir,
        definition("base_quality_counts"),
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(2)
    accuracies = np.array([0.97, 0.9, 0.85, 0.8, 0.6, 0.5])
    true_labels = np.where(rng.random((10_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((10_000, 6)) < accuracies, true_labels, -true_labels
    ) * (rng.random((10_000, 6)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(list(zip(votes.tolist())), "votes array<int>"), 6
    )
    assert [model.accuracy(rule_index) for rule_index in range(6)] == pytest.approx(
        accuracies, abs=0.04
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.probability((GOOD, 0, 0, 0, BAD, BAD)) > 0.9


def test_predictions_match_unseen_labels(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    results = rows(
        document_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id"),
        "kept",
        "good",
    )
    assert (
        sum(is_kept != is_good for is_kept, is_good in results)
        <= 1
        < 20
        < sum(not is_good for _, is_good in results)
    )


def test_keeps_clean_corpus_despite_one_noisy_rule(spark):
    rng = random.Random(3)
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(n, random_text(rng, rng.randrange(5, 40))) for n in range(600)],
    )
    assessed_df, model = assess_quality(
        docs_df, [*QUALITY_RULES, QualityRule("whim", "doc_id % 2", (0, 0), (0, 0))]
    )
    assert rows(assessed_df.groupBy("kept").count()) == [(True, 600)]
    assert model.accuracy(len(QUALITY_RULES)) < 0.6 < 0.9 < model.accuracy(0)


def test_drop_low_quality_distinguishes_rows_with_duplicate_ids(spark):
    rng = random.Random(4)
    good_docs = [(1, random_text(rng)), *[(None, random_text(rng))] * 2]
    bad_docs = [
        (1, " | ".join(words(rng, 99))),
        (None, "!! ".join(words(rng, 99)).upper()),
        (1, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", good_docs + bad_docs),
        "words",
        "kept",
        "text_key",
        "identity",
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and rows(filtered_df, "doc_id", "text") == good_docs
    )
    assert drop_low_quality(docs_df.limit(0)).isEmpty()
