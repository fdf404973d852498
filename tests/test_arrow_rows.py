"""Tests for converting Arrow record batches to Python tuples."""

import pyarrow as pa

from shipmatch.sources.arrow_rows import iter_row_tuples


def test_preserves_types_and_nulls():
    expected = [
        (2**62 + 1, None, 0.5, "é", b"\xff\0"),
        (0, 2**62 + 1, None, None, None),
        (-1, 0, 0.0, "", b""),
    ]
    batch = pa.record_batch(list(map(list, zip(*expected))), names=list("abcde"))
    assert repr(list(iter_row_tuples(batch))) == repr(expected)
    assert list(iter_row_tuples(batch.slice(2))) == expected[2:]
