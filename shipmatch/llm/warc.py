"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Each task streams one file at a time, record by record. Corruption only loses the affected records,
because reading resumes at the next valid gzip member.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from shipmatch.llm.http_bodies import decode_page_text, decode_http_body
from shipmatch.scratch import materialize
from shipmatch.sources.files import Files
from shipmatch.sources.folders import Folder
from shipmatch.workers import arrow_schema, register_pickle_by_value

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"
BLOCK_BYTES = 1 << 13
BATCH_BYTES = 1 << 21
# WARC requires a target URI, so this placeholder represents a missing URL.
PLACEHOLDER_URL = "about:blank"
PAGE_SCHEMA = (
    "file string, offset bigint, length bigint, page_id bigint, url string, html string"
)


class Extent(NamedTuple):
    """A byte range of a file. ``record`` is the decompressed gzip member, or None if the range is corrupt."""

    offset: int
    length: int
    sha256: bytes
    record: bytes | None


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in (headers | block_headers).items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=5,
        mtime=0,
    )


def _write_file(
    uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename, record_number = f"pages-{TaskContext.get().partitionId():07}.warc.gz", 0

    def build_headers(record_type: str) -> dict[str, object]:
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{uri}/{filename}#{date}/{record_number}"
        )
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": date,
        }

    with Files(uri).writing(filename) as file:
        headers = build_headers("warcinfo") | {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        file.write(_serialize_record(headers, b"format: WARC File Format 1.1\r\n"))
        for record_number, row in enumerate(
            (
                row
                for batch in chain([first_batch], batches)
                for row in zip(*batch.columns)
            ),
            1,
        ):
            page_id, url, html = (value.as_py() for value in row)
            target_uri = re.sub(
                r"\s", lambda match: quote(match[0]), url or PLACEHOLDER_URL
            )
            content_type = None if html is None else "text/html; charset=utf-8"
            headers = build_headers("resource") | {
                "WARC-Target-URI": target_uri,
                "Page-ID": page_id,
                "Content-Type": content_type,
            }
            file.write(_serialize_record(headers, (html or "").encode()))
    yield pa.record_batch({"file": [filename], "n_pages": [record_number]})


def write_warc(
    pages_df: DataFrame, path: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder on shared storage and return the list of files.

    Each partition becomes one file and each row, including duplicates, one resource record. A null html is written
    without a content type, a null or empty url as ``PLACEHOLDER_URL``, and whitespace in a url is percent-encoded.
    Other columns are ignored, and empty input produces an empty folder. A retried task overwrites its own file.
    """
    folder = Folder(pages_df.sparkSession, path)
    folder.create()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_file, folder.uri, date)
    return materialize(
        pages_df.select("page_id", "url", "html").mapInArrow(
            write_partition, "file string, n_pages bigint"
        )
    )


def _read_gzip_member(file: BinaryIO, offset: int) -> Extent | None:
    decompressor = zlib.decompressobj(wbits=31)
    digest = hashlib.sha256()
    chunks = []
    length = 0
    file.seek(offset)
    while not decompressor.eof and (block := file.read(BLOCK_BYTES)):
        try:
            chunks.append(decompressor.decompress(block))
        except zlib.error:
            return None
        consumed = block[: len(block) - len(decompressor.unused_data)]
        digest.update(consumed)
        length += len(consumed)
    return (
        Extent(offset, length, digest.digest(), b"".join(chunks))
        if decompressor.eof
        else None
    )


def _read_corrupt_extent(file: BinaryIO, offset: int, file_size: int) -> Extent:
    """Return the extent from ``offset`` to the next valid gzip member or the end of the file."""
    digest, position = hashlib.sha256(), offset
    while position == offset or (
        position < file_size and not _read_gzip_member(file, position)
    ):
        file.seek(position)
        block = file.read(BLOCK_BYTES + len(GZIP_MAGIC))
        skipped = block[
            : (
                magic_index
                if (magic_index := block.find(GZIP_MAGIC, 1)) > 0
                else BLOCK_BYTES
            )
        ]
        digest.update(skipped)
        position += len(skipped)
    return Extent(offset, position - offset, digest.digest(), None)


def iter_extents(file: BinaryIO) -> Iterator[Extent]:
    """Yield contiguous extents that cover the entire file."""
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        extent = _read_gzip_member(file, offset) or _read_corrupt_extent(
            file, offset, file_size
        )
        yield extent
        offset += extent.length


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its headers, keyed by lowercase name, and the remaining bytes."""
    header_block, _, payload = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, payload


def _parse_int64(value: str) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is malformed or out of range."""
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        else None
    )


def extract_page_identity(headers: dict[str, str]) -> dict:
    """Extract ``page_id`` and ``url`` from a record's headers. Either may be None."""
    url = headers.get("warc-target-uri", PLACEHOLDER_URL)
    return {
        "page_id": _parse_int64(headers.get("page-id", "")),
        "url": None if url == PLACEHOLDER_URL else url,
    }


def scan_archives(
    spark: SparkSession,
    path: str,
    parse_extent: Callable[[Extent], dict | None],
    schema: str,
) -> DataFrame:
    """Return ``file``, ``offset``, ``length`` and the ``parse_extent`` fields for extents in a folder's ``*.warc.gz``."""
    uri = Folder(spark, path).uri
    output_schema = arrow_schema(schema)

    def scan_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for filename in (
            filename for batch in file_batches for filename in batch["file"].to_pylist()
        ):
            rows, batch_bytes = [], 0
            with io.BufferedReader(Files(uri).open(filename), BATCH_BYTES) as file:
                for extent in iter_extents(file):
                    if (row := parse_extent(extent)) is not None:
                        rows.append(
                            {
                                "file": filename,
                                "offset": extent.offset,
                                "length": extent.length,
                            }
                            | row
                        )
                    if (
                        batch_bytes := batch_bytes + len(extent.record or b"")
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, output_schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    # Spark lists the files and partitions them by size, but does not read them because the content column is pruned.
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files_df.select(substring_index("path", "/", -1).alias("file")).mapInArrow(
        scan_partition, schema
    )


def _parse_page(extent: Extent) -> dict | None:
    warc_headers, payload = split_message(extent.record or b"")
    if warc_headers.get("warc-type") not in ("resource", "response"):
        return None
    content_headers = warc_headers
    body = payload[: _parse_int64(warc_headers.get("content-length", ""))]
    if warc_headers.get("content-type", "").startswith("application/http"):
        content_headers, raw_body = split_message(body)
        body = decode_http_body(content_headers, raw_body)
    html = decode_page_text(content_headers.get("content-type", ""), body)
    return extract_page_identity(warc_headers) | {
        "html": html if body or "content-type" in content_headers else None
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages from a folder of archives, each with its ``file``, ``offset`` and ``length``.

    Resource and response records count as pages. Responses are stripped of HTTP headers, dechunked, decompressed and
    decoded using their charset. A malformed ID becomes null, and a record with a malformed length is read to its end.
    Other record types and corrupt bytes are skipped; ``fixity`` reports those.
    """
    return scan_archives(spark, path, _parse_page, PAGE_SCHEMA)
