"""An on-disk index that maps 64-bit keys to records in constant time using a minimal perfect hash function.

The function is built with hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into
small buckets, and each bucket gets a *pilot* value that hashes its keys to free slots. ``n`` keys fill exactly
slots 0 to ``n - 1``. Keys are not stored, so an unknown key also maps to some slot: records carry a fingerprint
that the reader must check to reject false positives.

File layout (little-endian): the slot count and bucket count, one pilot per bucket, the start offset of each slot's
records plus a final end offset, and the records.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from shipmatch.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    concat_ranges,
)
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

KEYS_PER_BUCKET = 2
INDEX_DTYPE = np.dtype("<i4")


def _hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).view(np.int64)


def _slots(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Map keys to slots. Single-key buckets need no search: their negative pilot encodes the slot directly."""
    hashed = mix64(keys.view(np.uint64) ^ mix64(pilots.astype(np.uint64))) % np.uint64(
        n_slots
    )
    return np.where(pilots < 0, ~pilots, hashed.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, largest buckets first. The search is vectorized over buckets of equal size."""
    pilots = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, INDEX_DTYPE)
    buckets = _hash_to_buckets(keys, len(pilots))
    sizes = np.bincount(buckets, minlength=len(pilots))
    keys_by_bucket = keys[np.argsort(buckets)]
    starts = lengths_to_offsets(sizes)
    is_free = np.ones(len(keys), bool)
    slot_owners = np.zeros(len(keys), np.int64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        candidate_pilots = count(1)
        while len(pending):
            pilots[pending] = next(candidate_pilots)
            slots = _slots(
                keys_by_bucket[starts[pending, None] + np.arange(size)],
                pilots[pending, None],
                len(keys),
            )
            slot_owners[slots] = key_ids = np.arange(slots.size).reshape(slots.shape)
            is_placed = (is_free[slots] & (slot_owners[slots] == key_ids)).all(axis=1)
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each key's slot under the perfect hash function."""
    return _slots(keys, pilots[_hash_to_buckets(keys, len(pilots))], n_slots)


def serialize_index(keys: np.ndarray, records: np.ndarray) -> bytes:
    """Serialize one or more keyed records as an index file. Records with the same key keep their input order."""
    unique_keys = np.unique(keys)
    pilots = find_pilots(unique_keys)
    slots = compute_slots(keys, pilots, len(unique_keys))
    header = np.concatenate(
        [
            [len(unique_keys), len(pilots)],
            pilots,
            lengths_to_offsets(np.bincount(slots)),
        ]
    )
    return (
        header.astype(INDEX_DTYPE).tobytes()
        + records[np.argsort(slots, kind="stable")].tobytes()
    )


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, positions: np.ndarray
) -> np.ndarray:
    """Return items of the array stored at ``offset``, using a single range read that spans all ``positions``."""
    first = int(positions.min())
    last = int(positions.max())
    content = file.read_at(
        (last + 1 - first) * dtype.itemsize, offset + first * dtype.itemsize
    )
    return np.frombuffer(content, dtype)[positions - first]


def lookup_records(
    file: pa.NativeFile, keys: np.ndarray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Look up one or more keys and return ``(key_indices, records)``, pairing each record with its index in ``keys``.

    A single-key lookup takes four reads of a few bytes each, regardless of file size.
    """
    n_slots, n_buckets = _read_items(file, 0, INDEX_DTYPE, np.arange(2)).tolist()
    pilots = _read_items(
        file, 2 * INDEX_DTYPE.itemsize, INDEX_DTYPE, _hash_to_buckets(keys, n_buckets)
    )
    slots = _slots(keys, pilots, n_slots)
    starts, stops = _read_items(
        file,
        (2 + n_buckets) * INDEX_DTYPE.itemsize,
        INDEX_DTYPE,
        np.stack([slots, slots + 1]),
    )
    records_offset = (3 + n_buckets + n_slots) * INDEX_DTYPE.itemsize
    return parent_row_indices(stops - starts), _read_items(
        file, records_offset, record_dtype, concat_ranges(starts, stops - starts)
    )
