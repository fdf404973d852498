"""Convert Arrow batches to Python values for tasks that must process rows one at a time."""

from collections.abc import Iterator

import pyarrow as pa

from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples. Supports numeric, string and binary columns."""
    return zip(*map(_column_to_list, batch.columns))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    NumPy converts in bulk whereas Arrow converts value by value, but NumPy would turn numeric nulls into NaN.
    """
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
