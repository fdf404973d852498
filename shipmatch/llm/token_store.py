"""Token ids stored as raw binary shards sorted by ``doc_id``, with constant-time lookup by ``doc_id``.

A store is a directory containing:

- ``<shard>.bin``: raw little-endian token ids, as narrow as the vocabulary allows, for memory-mapping in training;
- ``<shard>.len``: the token count of each document in the shard, as little-endian 32-bit integers;
- ``<part>.idx``: a minimal perfect hash index from a key's hash to a fingerprint, a shard and an offset;
- ``store.json``: the token id dtype, the number of index partitions and each shard's start offset. Written last.

Each file is written by a single task under a hidden temporary name and then renamed, so task retries are safe.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, pmod, xxhash64
from tokenizers import AddedToken, Tokenizer

from shipmatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    set_default_arrow_batch_size,
)
from shipmatch.llm.corpus import read_corpus, text_key, resolve_tokenizer_path
from shipmatch.llm.perfect_hash import serialize_index, lookup_records
from shipmatch.llm.words import NON_WHITESPACE_MASK, TokenizedTexts
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.files import Files
from shipmatch.sources.folders import Folder
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
KEYS_PER_PART = 1 << 16
WORD_CACHE_SIZE = 2_000_000
CHUNK_BYTES = 4 << 20
IDS_PER_BATCH = 1 << 20
METADATA_FILE = "store.json"
WIDE_ID_DTYPE = np.dtype("<u4")
# Location of one key's documents within a shard: ``offset`` is in tokens, ``row`` and ``count`` are in documents.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("row", "<i4"),
        ("count", "<i4"),
    ]
)
_INDEX_ENTRY_SCHEMA = "fingerprint bigint, offset bigint, shard int, row int, count int"


class Encoder:
    """Encodes texts into 32-bit token ids using the tokenizers library.

    A tokenizer that discards whitespace encodes a word the same way in any context. In that case each distinct
    word is encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  OF the\n\n2 .\tEnd\r\f\v."
        self._by_words = self._ids([probe]) == [
            list(chain.from_iterable(self._ids(probe.split())))
        ]
        self._keeps_case = self._ids([probe]) != self._ids([probe.lower()])
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        if self._by_words:
            # Words never contain a newline, so it can serve as a separator token to encode many words in one call.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _learn(self, words: pa.Array) -> None:
        joined_batches = (
            "\n".join([*batch, ""])
            for batch in batched(words.cast(pa.large_string()).to_pylist(), 256)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids([text])[0] for text in joined_batches),
            WIDE_ID_DTYPE,
        )
        separator_positions = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = np.concatenate(
            [[0], separator_positions - np.arange(len(separator_positions))]
        )
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                to_list_array(offsets, np.delete(ids, separator_positions)),
            ]
        )

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        if len(self._known_words) > WORD_CACHE_SIZE:
            # Evict the newest cache entries: the words seen first tend to be the most frequent.
            retained = slice(WORD_CACHE_SIZE // 2)
            self._known_words, self._known_ids = (
                self._known_words[retained],
                self._known_ids[retained],
            )
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_words:
            return [
                np.array(ids, WIDE_ID_DTYPE).tobytes()
                for ids in self._ids(texts.fill_null("").to_pylist())
            ]
        words = TokenizedTexts(texts, NON_WHITESPACE_MASK, self._keeps_case)
        dict_encoded = words.spelled(np.arange(len(words))).dictionary_encode()
        ids_per_word = self._ids_of_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[words.bounds]
        return [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]


def _get_cached_encoder(broadcast: Broadcast) -> Encoder:
    """Return the encoder cached on the broadcast value. A worker loads that once, so its tasks share the word cache."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


def _write_shard(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write the partition's documents as one shard and yield each document's location."""
    if (first_batch := next(batches, None)) is None:
        return
    files = Files(uri)
    encoder = _get_cached_encoder(tokenizer)
    shard = TaskContext.get().partitionId()
    eos_bytes = np.array(end_id, WIDE_ID_DTYPE).tobytes()
    offset = 0
    row = 0
    with files.writing(f"{shard:07}.bin") as tokens_file, files.writing(
        f"{shard:07}.len"
    ) as lengths_file:
        for batch in chain([first_batch], batches):
            sizes = []
            for encoded in map(encoder.encode, iter_text_chunks(batch["text"])):
                tokens_file.write(
                    np.frombuffer(
                        eos_bytes.join([*encoded, b""]), WIDE_ID_DTYPE
                    ).astype(id_type)
                )
                sizes += [len(ids) // WIDE_ID_DTYPE.itemsize + 1 for ids in encoded]
            lengths_file.write(np.array(sizes, WIDE_ID_DTYPE))
            offsets, rows = offset + lengths_to_offsets(sizes), np.arange(
                row, row + len(batch), dtype=np.int32
            )
            columns = [
                batch["doc_id"],
                np.full_like(rows, shard),
                rows,
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "shard", "row", "offset", "size"])
            offset, row = offsets[-1], row + len(batch)


def _write_index(locations_df: DataFrame, uri: str, n_parts: int) -> None:
    """Write the index partitions. Each key has one entry per shard, so duplicate ids do not skew the index."""

    def write_partition(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("shard")
        records = np.rec.fromarrays(
            [entries[name].to_numpy() for name in INDEX_ENTRY_DTYPE.names],
            INDEX_ENTRY_DTYPE,
        )
        Files(uri).write(
            f"{entries['part'][0].as_py():07}.idx",
            serialize_index(entries["key"].to_numpy(), records),
        )
        return entries.select(["part"]).slice(0, 1)

    aggregations = (
        F.min("offset").alias("offset"),
        F.min("row").alias("row"),
        F.count("*").alias("count"),
    )
    entries_df = _with_hash_columns(
        locations_df.groupBy("doc_id", "shard").agg(*aggregations), n_parts
    )
    entries_df.groupBy("part").applyInArrow(write_partition, "part bigint").count()


def _with_hash_columns(df: DataFrame, n_parts: int) -> DataFrame:
    key = xxhash64("doc_id")
    return df.withColumns(
        {
            "key": key,
            "fingerprint": xxhash64("doc_id", "doc_id"),
            "part": pmod(key, n_parts),
        }
    )


def _hash_doc_id(doc_id: int | None) -> np.ndarray:
    """Compute the key and fingerprint to match Spark's ``xxhash64``, which uses seed 42 and returns it for null."""
    hashes = [42, 42]
    if doc_id is not None:
        id_bytes = doc_id.to_bytes(8, "little", signed=True)
        hashes[0] = xxhash.xxh64_intdigest(id_bytes, 42)
        hashes[1] = xxhash.xxh64_intdigest(id_bytes, hashes[0])
    return np.array(hashes, np.uint64).view(np.int64)


class TokenStore:
    """Reads the token store at a URI, with or without Spark."""

    def __init__(self, uri: str):
        metadata = json.loads(Files(uri).read(METADATA_FILE))
        self.uri = uri
        self.id_type = np.dtype(metadata["id_type"])
        self.n_parts = metadata["index_parts"]
        self.shard_starts = dict(metadata["shard_starts"])

    def _entries(
        self, keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys from a single index partition and return ``(key_indices, entries)`` for the matches."""
        files = Files(self.uri)
        filename = f"{keys[0] % self.n_parts:07}.idx"
        if not files.find(filename):
            return np.empty(0, np.int64), np.empty(0, INDEX_ENTRY_DTYPE)
        with files.open(filename) as file:
            key_indices, entries = lookup_records(file, keys, INDEX_ENTRY_DTYPE)
        is_match = entries["fingerprint"] == fingerprints[key_indices]
        return key_indices[is_match], entries[is_match]

    def _documents(self, entries: list[dict]) -> Iterator[dict]:
        files = Files(self.uri)
        bytes_per_id = self.id_type.itemsize
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with files.open(f"{shard:07}.bin") as tokens_file, files.open(
                f"{shard:07}.len"
            ) as lengths_file:
                for entry in shard_entries:
                    sizes = lengths_file.read_at(
                        entry["count"] * WIDE_ID_DTYPE.itemsize,
                        entry["row"] * WIDE_ID_DTYPE.itemsize,
                    )
                    offset = entry["offset"]
                    for size in np.frombuffer(sizes, WIDE_ID_DTYPE).tolist():
                        ids = np.frombuffer(
                            tokens_file.read_at(
                                size * bytes_per_id, offset * bytes_per_id
                            ),
                            self.id_type,
                        ).astype(WIDE_ID_DTYPE)
                        start = self.shard_starts[shard] + offset
                        yield {
                            "doc_id": entry["doc_id"],
                            "start": start,
                            "n_tokens": size,
                            "ids": ids.tobytes(),
                        }
                        offset += size

    def get(self, doc_id: int | None) -> list[np.ndarray]:
        """Return the token ids of each document with this ``doc_id``: usually one array, or none if not found."""
        _, entries = self._entries(*_hash_doc_id(doc_id)[:, None])
        entry_dicts = [
            dict(zip(INDEX_ENTRY_DTYPE.names, entry), doc_id=doc_id)
            for entry in entries.tolist()
        ]
        return [
            np.frombuffer(document["ids"], WIDE_ID_DTYPE)
            for document in self._documents(entry_dicts)
        ]

    def fetch(self, doc_ids_df: DataFrame) -> DataFrame:
        """Return one row per stored document whose ``doc_id`` appears in ``doc_ids_df``.

        ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian unsigned
        32-bit integers. Only keys and offsets are shuffled.
        """

        def lookup_entries(keys: pa.Table) -> pa.Table:
            key_indices, entries = self._entries(
                keys["key"].to_numpy(), keys["fingerprint"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": keys["doc_id"].take(key_indices),
                    **{name: entries[name] for name in INDEX_ENTRY_DTYPE.names},
                }
            )

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "doc_id": pa.int64(),
                    "start": pa.int64(),
                    "n_tokens": pa.int64(),
                    "ids": pa.binary(),
                }
            )
            buffer, buffered_tokens = [], 0
            for document in chain.from_iterable(
                self._documents(batch.to_pylist()) for batch in batches
            ):
                buffer.append(document)
                if (
                    buffered_tokens := buffered_tokens + document["n_tokens"]
                ) >= IDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_tokens = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

        keys_df = _with_hash_columns(
            doc_ids_df.select(col("doc_id").cast("long")).distinct(), self.n_parts
        )
        entries_df = keys_df.groupBy("part").applyInArrow(
            lookup_entries, f"doc_id bigint, {_INDEX_ENTRY_SCHEMA}"
        )
        # Set the partition count explicitly: entries are tiny relative to their data, so AQE would over-coalesce them.
        sorted_df = entries_df.repartition(
            max(1, len(self.shard_starts)), "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = EOS_TOKEN_ID,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write a store to a new directory shared by all executors.

    Writes one shard per shuffle partition. A null or empty text is stored as just ``end_id``. Rows with a null
    ``doc_id`` sort first and can be looked up by null. Rows with duplicate ids are all stored, in a deterministic
    order based on their text. Other columns are ignored, and an empty input produces an empty store.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    folder = Folder(docs.sparkSession, path)
    folder.create()
    set_default_arrow_batch_size(docs.sparkSession)

    keyed_df = docs.select(col("doc_id").cast("long"), text_key(), "text")
    sorted_df = keyed_df.repartitionByRange("doc_id", "text_key").sortWithinPartitions(
        "doc_id", "text_key"
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    write_partition = partial(_write_shard, folder.uri, tokenizer, end_id, id_type)
    locations_df = materialize(
        sorted_df.mapInArrow(
            write_partition,
            "doc_id bigint, shard int, row int, offset bigint, size bigint",
        )
    )
    shard_stats = sorted(
        locations_df.groupBy("shard").agg(F.sum("size"), F.count("*")).collect()
    )

    n_parts = sum(count for _, _, count in shard_stats) // keys_per_part + 1
    _write_index(locations_df, folder.uri, n_parts)

    shard_starts = list(
        zip(
            (shard for shard, _, _ in shard_stats),
            accumulate((size for _, size, _ in shard_stats), initial=0),
        )
    )
    metadata = {
        "id_type": id_type,
        "end_id": end_id,
        "index_parts": n_parts,
        "shard_starts": shard_starts,
    }
    Files(folder.uri).write(METADATA_FILE, json.dumps(metadata).encode())
    return TokenStore(folder.uri)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a store at ``output``, then fetch each by id and return its offset, length and checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        output or new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    return store.fetch(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
