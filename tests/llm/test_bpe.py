"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import hashlib
import random

import pytest
import tiktoken

from shipmatch.llm.bpe import (
    RANKS_FILE,
    SPLIT_PATTERN,
    Vocabulary,
    bpe_round_trip,
    decode,
    encode,
    read_ranks,
)
from shipmatch.llm.corpus import read_corpus, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANKS_FILE))


def assert_matches_tiktoken(spark, ranks, texts):
    docs = make_corpus_df(spark, "documents", [(None, text) for text in texts])
    vocabulary = Vocabulary(ranks)
    actual = decode(
        encode(with_conflicting_columns(docs, "token_ids", "decoded"), vocabulary),
        vocabulary,
    ).collect()
    reference_encoder = make_tiktoken_encoder(ranks)
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            reference_encoder(row.text or ""),
            (row.text or "").encode(),
        ), row.text


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    alphabet = [*"aeinrst  \n\t'.,09É中😀́ \u0085\x1c　²", "'ll", "'S", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    texts += [
        "".join(rng.choices("aeinrst", k=length))
        for length in (*range(1, 70), 511, 512, 513, 20_000)
    ]
    assert_matches_tiktoken(
        spark,
        ranks,
        [
            *texts,
            *EDGE_CASE_TEXTS * 2,
            " " * 9000 + "x",
            "=" * 511,
            random_text(rng, 80_000),
        ],
    )


def test_merges_leftmost_on_ties_and_supports_arbitrary_ranks(spark):
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 7))).encode() for _ in range(40)}
    )
    ranks = BYTE_RANKS | dict(
        zip([b"xyz", *rng.sample(tokens, len(tokens))], range(256, 999))
    )
    texts = [
        "".join(rng.choices("ab", k=rng.choice([3, 9, 40, 600]))) for _ in range(300)
    ]
    assert_matches_tiktoken(spark, ranks, [*texts, "xyz", "xyzz", "a" * 7])


def test_unknown_token_ids_decode_to_null(spark):
    token_ids = [[195], [], None, [256], [-1], [97, None]]
    df = spark.createDataFrame(
        list(enumerate(token_ids)), "n int, token_ids array<int>"
    )
    assert [
        row[1] for row in rows(decode(df, Vocabulary(BYTE_RANKS)), "n", "decoded")
    ] == [b"\xc3", b"", *[None] * 4]
    assert encode(
        make_corpus_df(spark, "documents", []), Vocabulary(BYTE_RANKS)
    ).isEmpty()


def test_sample_document_digests_match_tiktoken(spark, ranks, sample_dir):
    def build_expected_row(doc_id, text):
        token_ids = reference_encoder(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, token_ids)), text)
            ),
        )

    reference_encoder = make_tiktoken_encoder(ranks)
    docs = rows(read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(bpe_round_trip(spark, sample_dir)) == [
        build_expected_row(*doc) for doc in docs
    ]
