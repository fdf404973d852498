"""Read export files as byte ranges aligned to record boundaries. A small file is a single range.

Record boundaries depend on every preceding quote. A large file is therefore first split into chunks at line breaks,
and a task scans each chunk twice: once assuming it starts outside a quoted field, and once inside. Combining these
small per-chunk stats in file order gives the actual boundaries and record numbers. Each range is then read with the
file's header prepended, so it can be parsed as a standalone export.
"""

import io
import re
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from shipmatch.functions.delimited import (
    BLANK_CHARS,
    BYTE_ORDER_MARK,
    COMPLETE_RECORD_PATTERN,
)
from shipmatch.sources.files import Files
from shipmatch.sources.import_tasks import (
    LISTING_SCHEMA,
    RecordBatches,
    is_file_unchanged,
)
from shipmatch.workers import arrow_schema, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_STATS_TYPE = (
    "struct<records: bigint, first_end: bigint, last_end: bigint, ends_inside: boolean>"
)
CHUNK_STATS_SCHEMA = f"{LISTING_SCHEMA}, start bigint, from_outside {CHUNK_STATS_TYPE}, from_inside {CHUNK_STATS_TYPE}"
RANGES_SCHEMA = f"{LISTING_SCHEMA}, header_end bigint, start bigint, stop bigint, rows_before bigint"
BYTES_PER_BATCH = 1 << 20
_WHOLE_RECORD_RE = re.compile(COMPLETE_RECORD_PATTERN.encode())


def read_lines_in_range(file: BinaryIO, start: int, stop: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines that start in ``[start, stop)``."""
    if start:
        file.seek(start - 1)
        file.readline(stop - start + 1)
    elif file.read(3) != BYTE_ORDER_MARK.encode():
        file.seek(0)
    offset = file.tell()
    chunk = file.read(max(stop - offset, 0))
    return offset, (
        chunk + file.readline() if chunk and not chunk.endswith(b"\n") else chunk
    )


def _compute_chunk_stats(chunk: bytes, offset: int, starts_in_quotes: bool) -> dict:
    """Return how many records end in a chunk, the first and last end offsets, and whether it ends inside quotes."""
    chunk = b'"' * starts_in_quotes + chunk + b"\n" * (not chunk.endswith(b"\n"))
    position, end_offsets = 0, []
    while record := _WHOLE_RECORD_RE.match(chunk, position):
        position = record.end()
        if record[0].strip(BLANK_CHARS.encode() + b"\n"):
            end_offsets.append(offset - starts_in_quotes + position)
    first_end = min(end_offsets, default=0)
    last_end = max(end_offsets, default=0)
    return {
        "records": len(end_offsets),
        "first_end": first_end,
        "last_end": last_end,
        "ends_inside": position < len(chunk),
    }


def _scan_chunks(
    uri: str, stretch_bytes: int, schema: pa.Schema, stretches: RecordBatches
) -> RecordBatches:
    folder = Files(uri)
    for row in (
        row
        for batch in stretches
        for row in batch.to_pylist()
        if is_file_unchanged(folder, row)
    ):
        with io.BufferedReader(folder.open(row["source_file"])) as file:
            offset, chunk = read_lines_in_range(
                file, row["start"], row["start"] + stretch_bytes
            )
        stats = {
            "from_outside": _compute_chunk_stats(chunk, offset, False),
            "from_inside": _compute_chunk_stats(chunk, offset, True),
        }
        yield pa.RecordBatch.from_pylist([row | stats], schema)


def _chunks_to_ranges(stretches: list[dict]) -> list[dict]:
    """Combine one file's chunk stats into record-aligned ranges.

    A file with an unterminated quote gets a single header-only range, flagged by a null ``stop``.
    """
    ranges, in_quotes, header_end, position, record_count = [], False, 0, 0, 0
    for chunk in stretches:
        stats = chunk["from_inside" if in_quotes else "from_outside"]
        in_quotes = stats["ends_inside"]
        if stats["records"]:
            ranges.append(
                (header_end, position, stats["last_end"], max(record_count - 1, 0))
            )
            header_end = header_end or stats["first_end"]
            position = stats["last_end"]
            record_count += stats["records"]
    if in_quotes or not ranges:
        ranges = [(header_end, 0, None if in_quotes else 0, 0)]
    return [
        stretches[0]
        | dict(zip(("header_end", "start", "stop", "rows_before"), byte_range))
        for byte_range in ranges
    ]


def plan_whole_file_ranges(files_df: DataFrame) -> DataFrame:
    """Return one byte range per listed file, covering the whole file."""
    zero = lit(0).cast("long")
    return files_df.withColumns(
        {
            "header_end": zero,
            "start": zero,
            "stop": col("size_bytes"),
            "rows_before": zero,
        }
    )


def plan_aligned_ranges(
    files_df: DataFrame, uri: str, stretch_bytes: int, num_tasks: int
) -> DataFrame:
    """Split each listed file into record-aligned ranges of roughly ``stretch_bytes``."""
    schema = arrow_schema(RANGES_SCHEMA)

    def build_ranges(chunk_stats: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _chunks_to_ranges(chunk_stats.sort_by("start").to_pylist()), schema
        )

    start_offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(stretch_bytes)))
    chunks_df = files_df.withColumn("start", start_offsets).repartition(
        num_tasks, "source_file", "start"
    )
    stats_df = chunks_df.mapInArrow(
        partial(_scan_chunks, uri, stretch_bytes, arrow_schema(CHUNK_STATS_SCHEMA)),
        CHUNK_STATS_SCHEMA,
    )
    return stats_df.groupBy("source_file").applyInArrow(build_ranges, RANGES_SCHEMA)


def _read_range_content(folder: Files, byte_range: dict) -> bytes | None:
    if not is_file_unchanged(folder, byte_range):
        return None
    with folder.open(byte_range["source_file"]) as file:
        # Substitute a single quote character for the unterminated record; it invalidates the file in the same way.
        records = (
            b'"'
            if byte_range["stop"] is None
            else file.read_at(
                byte_range["stop"] - byte_range["start"], byte_range["start"]
            )
        )
        return file.read_at(byte_range["header_end"], 0) + records


def read_ranges(uri: str, ranges: RecordBatches) -> RecordBatches:
    """Add a ``content`` column with each range's bytes.

    The content is null if the file has changed since it was listed, in which case it belongs to a later run.
    """
    folder = Files(uri)
    for batch in ranges:
        contents, buffered_bytes = [], 0
        for num_read, byte_range in enumerate(batch.to_pylist(), 1):
            contents.append(_read_range_content(folder, byte_range))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or num_read == len(batch):
                yield batch[num_read - len(contents) : num_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
