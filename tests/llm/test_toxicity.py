"""Tests for the toxicity classifier and its thresholds. The toxic term in these texts is a made-up word."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shipmatch.llm.corpus import read_corpus
from shipmatch.llm.text_cnn import TextBatch, TextCnn
from shipmatch.llm.toxicity import (
    assess_toxicity,
    document_toxicity,
    drop_toxic,
    fit_language_thresholds,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def random_toxic_text(rng):
    return " ".join(
        f"{random_text(rng, 2)} blargh{rng.choice(SYLLABLES)}" for _ in range(3)
    )


def make_labelled_corpus():
    rng = random.Random(1)
    docs = [
        (n, random_text(rng, 6) if n % 3 else random_toxic_text(rng), "en")
        for n in range(240)
    ]
    return docs, [(n, None, int(n % 3 == 0)) for n in range(240)]


def test_gradients_match_finite_differences():
    model, labels = TextCnn(), np.array([1, 0])
    texts = pa.array(["these are some words of a text", "and others follow here now"])
    model.embeddings = (
        np.random.default_rng(0)
        .normal(0, 0.3, model.embeddings.shape)
        .astype(np.float32)
    )
    dense_grads, buckets, embedding_grads = model.gradients(TextBatch(texts), labels)

    def estimate_gradient(parameter, index, step=0.003):
        losses = []
        for delta in (step, -2 * step, step):
            parameter[index] += delta
            losses.append(-np.log(np.abs(1 - labels - model.scores(texts))).mean())
        return (losses[0] - losses[1]) / (2 * step)

    for name, gradient in dense_grads.items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(getattr(model, name), index) == pytest.approx(
            gradient[index], rel=0.02
        )
    row, column = np.unravel_index(
        np.abs(embedding_grads).argmax(), embedding_grads.shape
    )
    assert estimate_gradient(model.embeddings, (buckets[row], column)) == pytest.approx(
        embedding_grads[row, column], rel=0.02
    )


def test_high_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = (
        document_toxicity(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    for is_flagged in (held_out_pdf.predicted == 1, held_out_pdf.rejected):
        assert (
            held_out_pdf.toxic[is_flagged].mean() > 0.95
            and is_flagged[held_out_pdf.toxic == 1].mean() > 0.9
        )


def test_scores_are_independent_of_held_out_labels_and_language(
    spark, tmp_path_factory
):
    docs, labels = make_labelled_corpus()
    flipped_labels = [
        (n, None, 1 - toxic if zlib.crc32(str(n).encode()) % 5 == 0 else toxic)
        for n, _, toxic in labels
    ]
    variants = (docs, labels), (
        [(n, text, "xx") for n, text, _ in reversed(docs)],
        flipped_labels,
    )
    data_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=doc_rows, labels=label_rows
        )
        for doc_rows, label_rows in variants
    )
    baseline_scores, variant_scores = (
        rows(document_toxicity(spark, data_dir), "doc_id", "score")
        for data_dir in data_dirs
    )
    assert np.allclose(baseline_scores, variant_scores)


def test_detects_unseen_word_form_at_end_of_long_text_and_keeps_edge_cases(spark):
    (docs, labels), rng = make_labelled_corpus(), random.Random(2)
    toxic_docs = [
        (None, random_text(rng, 30_000) + " Blarghish, blarghest blarghs!"),
        *[(900, random_toxic_text(rng), "de")] * 2,
    ]
    clean_docs = [
        (900, text) for text in [*EDGE_CASE_TEXTS, random_text(rng, 3000)]
    ] * 2
    labels += [(None, 1, 1), (900, 1, None), (1, 1, 7), labels[0]]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", docs + toxic_docs + clean_docs),
        "score",
        "toxic",
        "label",
    )
    filtered_df = drop_toxic(docs_df, make_corpus_df(spark, "labels", labels))
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(240) if n % 3] + [
        (900,)
    ] * len(clean_docs)


def test_fits_optimal_threshold_per_language_with_enough_labels(spark):
    scores_by_lang = {
        "low": (0.1, 0.335),
        "high": (0.655, 0.9),
        "easy": (0.1, 0.9),
        None: (0.1, 0.455),
    }
    examples = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    examples.append(("rare", 0.3, 1))
    scored_df = spark.createDataFrame(
        [(n, *example) for n, example in enumerate(examples)],
        ["doc_id", "lang", "score", "toxic"],
    )
    thresholds_df = fit_language_thresholds(
        scored_df, scored_df.select("doc_id", "toxic")
    )
    assert rows(thresholds_df) == [
        ("easy", 0.5),
        ("high", 0.66),
        ("low", 0.33),
        (None, 0.45),
    ]


@pytest.mark.parametrize("docs", [[], [(1, "some text")]])
def test_flags_no_documents_without_labels(spark, docs):
    assessed_df = assess_toxicity(
        make_corpus_df(spark, "documents", docs), make_corpus_df(spark, "labels", [])
    )
    assert rows(assessed_df, "toxic") == [(False,)] * len(docs)
