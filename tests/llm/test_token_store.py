"""Check the token store and its perfect hash index against the tokenizers library and the raw shard files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shipmatch.llm.corpus import read_corpus, resolve_tokenizer_path
from shipmatch.llm.perfect_hash import (
    find_pilots,
    serialize_index,
    lookup_records,
    compute_slots,
)
from shipmatch.llm.token_store import (
    TOKENIZER_FILE,
    Encoder,
    stored_token_ids,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 70_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * 2**33 - 5
    assert sorted(compute_slots(keys, find_pilots(keys), count)) == list(range(count))


def test_single_key_lookup_reads_few_bytes_of_large_index():
    class RecordingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    keys, read_sizes = np.arange(50_000), []
    _, records = lookup_records(
        RecordingReader(serialize_index(keys, keys * 7)), np.array([123]), keys.dtype
    )
    assert (list(records), read_sizes) == ([861], [8, 4, 8, 8])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(1)
    alphabet = [*"abE  \n\t\v'.,09ÉΣİ中😀́ \u0085\x1c\x00", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)),
    ]
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str())
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(texts, name)


def test_shards_store_token_ids_in_order_and_support_key_lookup(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 25_000),
        *(random_text(rng, 1) for _ in range(100)),
    ]
    docs = [
        (None, "no id"),
        *sorted(zip(rng.sample(range(-999, 999), len(texts)), texts)),
        *[(2**62, "twice")] * 2,
    ]
    expected_ids = [[*ids, 2] for ids in reference_token_ids(text for _, text in docs)]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", rng.sample(docs, len(docs))),
        "shard",
        "key",
        "offset",
    )
    store = write_token_store(
        docs_df,
        f"{tmp_path}/a store",
        resolve_tokenizer_path(TOKENIZER_FILE),
        keys_per_part=10,
    )

    shards = [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*/*.bin"))]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == [
        token_id for ids in expected_ids for token_id in ids
    ]
    lookup_keys_df = docs_df.select("doc_id").union(spark.range(5000, 5100))
    expected_rows = list(
        zip(
            accumulate(map(len, expected_ids), initial=0),
            (doc_id for doc_id, _ in docs),
            expected_ids,
        )
    )
    fetched_rows = rows(store.fetch(lookup_keys_df), "start", "doc_id", "ids")
    assert [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in fetched_rows
    ] == expected_rows
    for key in (None, docs[5][0], 2**62, 5000):
        assert [ids.tolist() for ids in store.get(key)] == [
            ids for _, doc_id, ids in expected_rows if doc_id == key
        ]
    with pytest.raises(FileExistsError):
        write_token_store(
            docs_df, f"{tmp_path}/a store", resolve_tokenizer_path(TOKENIZER_FILE)
        )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        make_corpus_df(spark, "documents", []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    assert store.get(1) == [] and store.fetch(spark.range(3).toDF("doc_id")).isEmpty()


def test_sample_document_checksums_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *rows(read_corpus(spark, data_dir, "documents"), "doc_id", "text")
    )
    token_arrays = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_arrays), initial=0),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert rows(stored_token_ids(spark, data_dir)) == list(expected)
