"""NumPy and Arrow helpers for use inside Spark tasks.

A *ragged* array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
CHUNK_BYTES = 1 << 20
# Added to each row's text size so that the number of rows per chunk is also bounded.
ROW_OVERHEAD_BYTES = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark transfers without per-element processing."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the non-null rows of a binary column into one flat array."""
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), dtype)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``max_bytes`` to bound a task's memory usage. Individual texts are never split."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(
            byte_lengths(texts) + ROW_OVERHEAD_BYTES, max_bytes
        )
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured.

    Several copies of each batch are held off-heap and in the Python worker. At Spark's default batch size, text
    columns can use hundreds of megabytes per executor.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def apply_in_chunks(
    func: Callable[[pa.Array], dict],
    texts: Column | str,
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk of texts in an Arrow UDF, returning its dict of arrays as a struct column."""
    set_default_arrow_batch_size(SparkSession.active())

    @arrow_udf(schema)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, max_bytes):
                yield pa.record_batch(func(chunk)).to_struct_array()

    return chunked_udf(texts)
