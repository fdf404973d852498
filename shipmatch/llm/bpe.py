"""Byte-level byte-pair encoding (BPE) and decoding using the ranks from a ``.tiktoken`` file.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are bucketed by length
into padded matrices, one piece per row. At each step, every row merges its leftmost lowest-rank pair, the matrix
shrinks by one column, and only the two pairs adjacent to each merge are looked up again in a hash table of id pairs.
"""

import base64
import heapq
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from shipmatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    byte_lengths,
    slice_by_size,
    concat_ranges,
)
from shipmatch.llm.corpus import read_corpus, resolve_tokenizer_path, expand_struct
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern these ranks were trained with. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 512)
CHUNK_BYTES = 4 << 20
# Sentinel used both as padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max


class PairHashTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        keys, merged_ranks = np.array(merges, np.int64).reshape(-1, 2).T
        self.bits = (4 * len(keys) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_TOKEN, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = merged_ranks[inserted]
            keys = keys[~inserted]
            merged_ranks = merged_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


class Vocabulary:
    """BPE tokens indexed by id, with their merge table. A token's id is its rank, and all 256 bytes must have one."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairHashTable(ranks)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _merge_matrix(ids: np.ndarray, pair_table: PairHashTable) -> np.ndarray:
    """Apply all BPE merges to each row of a padded id matrix. The result is padded to the same shape."""
    result = np.full_like(ids, NO_TOKEN)
    active_rows = np.arange(len(ids))
    # Pad both sides so that every merge has a left and a right neighbor.
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = pair_table.lookup(ids[:, :-1], ids[:, 1:])
    while len(ids):
        width = ids.shape[1]
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), merge_pos]
        can_merge = min_ranks != NO_TOKEN
        result[active_rows[~can_merge], : width - 2] = ids[~can_merge, 1:-1]
        active_rows, ids, ranks, merge_pos, min_ranks = (
            arr[can_merge] for arr in (active_rows, ids, ranks, merge_pos, min_ranks)
        )

        rows = np.arange(len(ids))
        keep_mask = np.arange(width) != merge_pos[:, None]
        ids, ranks = ids[keep_mask].reshape(-1, width - 1), ranks[
            keep_mask[:, :-1]
        ].reshape(-1, width - 2)
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = pair_table.lookup(
            ids[rows, merge_pos - 1], min_ranks
        )
        ranks[rows, merge_pos] = pair_table.lookup(min_ranks, ids[rows, merge_pos + 1])
    return result


def _merge_with_heap(ids: np.ndarray, ranks: dict[int, int]) -> list[int]:
    """Apply the same merges to one piece using a heap, since ``_merge_matrix`` is quadratic in piece length."""
    ids = [NO_TOKEN, *ids.tolist(), NO_TOKEN]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_pair_rank(left: int) -> int:
        return ranks.get(ids[left] << 32 | ids[next_pos[left]], NO_TOKEN)

    heap = sorted((get_pair_rank(left), left) for left in range(len(ids) - 1))
    while heap[0][0] != NO_TOKEN:
        rank, left = heapq.heappop(heap)
        if rank == get_pair_rank(left):
            right = next_pos[left]
            ids[left], ids[right] = rank, NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for neighbor in (prev_pos[left], left):
                heapq.heappush(heap, (get_pair_rank(neighbor), neighbor))
    return ids[1:-1]


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pieces as a ragged array of token ids. Each piece is merged in place within its own byte range."""
    lengths = byte_lengths(pieces)
    offsets = lengths_to_offsets(lengths)
    ids = vocabulary.byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]

    # A piece found in the vocabulary maps directly to that token, even if no merge sequence produces it.
    exact_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
    ids[np.repeat(exact_ids != NO_TOKEN, lengths)] = NO_TOKEN
    ids[offsets[:-1][exact_ids != NO_TOKEN]] = exact_ids[exact_ids != NO_TOKEN]
    lengths = np.where(exact_ids == NO_TOKEN, lengths, 0)

    for prev_width, width in pairwise((0, *BUCKET_WIDTHS)):
        bucket = np.flatnonzero((prev_width < lengths) & (lengths <= width))
        positions = concat_ranges(offsets[bucket], lengths[bucket])
        valid_mask = np.arange(width) < lengths[bucket, None]
        matrix = np.full(valid_mask.shape, NO_TOKEN, np.int32)
        matrix[valid_mask] = ids[positions]
        ids[positions] = _merge_matrix(matrix, vocabulary.pairs)[valid_mask]

    if len(oversized := np.flatnonzero(lengths > BUCKET_WIDTHS[-1])):
        occupied = vocabulary.pairs.keys >= 0
        ranks = dict(
            zip(
                vocabulary.pairs.keys[occupied].tolist(),
                vocabulary.pairs.ranks[occupied].tolist(),
            )
        )
        for start, stop in zip(offsets[oversized], offsets[oversized + 1]):
            ids[start:stop] = _merge_with_heap(ids[start:stop], ranks)
    return ids[ids != NO_TOKEN], lengths_to_offsets(ids != NO_TOKEN)[offsets]


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> dict:
    pieces_per_text = list(
        map(regex.compile(vocabulary.pattern).findall, texts.fill_null("").to_pylist())
    )
    pieces = pa.array(
        list(chain.from_iterable(pieces_per_text)), pa.binary()
    ).dictionary_encode()
    ids, offsets = _encode_pieces(pieces.dictionary, vocabulary)
    piece_indices = pieces.indices.to_numpy()
    token_counts = np.diff(offsets)[piece_indices]
    text_offsets = lengths_to_offsets(token_counts)[
        lengths_to_offsets([len(text_pieces) for text_pieces in pieces_per_text])
    ]
    return {
        "token_ids": to_list_array(
            text_offsets, to_list_array(offsets, ids).take(piece_indices).values
        )
    }


def _decode_token_lists(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded_chunks = []
    for row_slice in slice_by_size(token_counts, CHUNK_BYTES // 4):
        ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        decoded_chunks.append(
            pc.binary_join(
                to_list_array(lengths_to_offsets(token_counts[row_slice]), token_bytes),
                b"",
            )
        )
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(decoded_chunks), None)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into ``token_ids``, replacing any existing column with that name.

    There are no special tokens: their strings are encoded as ordinary text. A null or empty text yields an empty
    array. All rows are kept, including duplicates, and no shuffle is needed.
    """
    encoded = apply_in_chunks(
        partial(_encode_texts, vocabulary), "text", "token_ids array<int>", CHUNK_BYTES
    )
    return expand_struct(docs, encoded)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``, replacing any existing column with that name.

    The result is binary because a token sequence may end in the middle of a character. It is null if the array
    is null or contains a null or unknown id.
    """
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_lists(tokens, id_lists)

    return docs.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> dict:
        encoded = _encode_texts(vocabulary, texts)
        return encoded | {
            "decoded": _decode_token_lists(vocabulary.tokens, encoded["token_ids"])
        }

    return expand_struct(
        docs,
        apply_in_chunks(
            round_trip, "text", "token_ids array<int>, decoded binary", CHUNK_BYTES
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary(read_ranks(resolve_tokenizer_path(RANKS_FILE)))
    return encode_and_decode(
        read_corpus(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
