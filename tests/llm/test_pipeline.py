"""End-to-end pipeline tests, with bad documents injected for each filter. The toxic term is a made-up word."""

import random

from corpus_pipeline import FILTER_STAGES, run
from shipmatch.llm.bpe import RANKS_FILE, Vocabulary, decode, read_ranks
from shipmatch.llm.corpus import read_corpus, resolve_tokenizer_path
from tests.llm.support import edited, random_text, words, write_corpus
from tests.support import rows

ADDED_COLUMNS = ["token_ids", "n_tokens", "decodes_to_text"]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [(n, random_text(rng), "en") for n in range(100)]
    benchmark_text = random_text(rng, 2)
    bad_docs_by_stage = {
        "quality_rules": [
            (200, None),
            (201, ""),
            (202, "### ".join(words(rng, 90))),
            (203, "again " * 90),
        ],
        "toxicity": [
            (n, " blargh ".join(random_text(rng, 3) for _ in range(4)))
            for n in range(300, 340)
        ],
        "near_duplicates": [
            (400, clean_docs[0][1]),
            (401, edited(rng, clean_docs[1][1], 1)),
            clean_docs[2],
        ],
        "decontamination": [(500, f"{random_text(rng)} {benchmark_text}")],
        "bpe_encoding": [],
    }
    docs = clean_docs + [
        doc for stage_docs in bad_docs_by_stage.values() for doc in stage_docs
    ]
    labels = [(n, None, int(n >= 300)) for n in (*range(70), *range(300, 335))]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )

    result_df = run(spark, data_dir, f"{tmp_path}/stages")
    for stage_name, _ in FILTER_STAGES:
        for doc in bad_docs_by_stage[stage_name]:
            docs.remove(doc)
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage_name}")
        assert rows(stage_df, "doc_id") == sorted(doc[:1] for doc in docs), stage_name
        assert (
            stage_df.drop(*ADDED_COLUMNS).schema
            == read_corpus(spark, data_dir, "documents").schema
        )
    decoded_df = decode(
        result_df, Vocabulary(read_ranks(resolve_tokenizer_path(RANKS_FILE)))
    )
    assert rows(decoded_df, "doc_id", "decoded", "decodes_to_text") == [
        (n, text.encode(), True) for n, text, _ in clean_docs
    ]


def test_handles_empty_corpus(spark, tmp_path):
    result_df = run(spark, write_corpus(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-3:] == ADDED_COLUMNS
