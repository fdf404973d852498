"""Tests for WARC reading, writing and fixity audits, using synthetic pages and simulated file corruption."""

import gzip
import hashlib
import io
import random
import shutil
import zlib

import pyarrow as pa
import pytest

from shipmatch.llm.fixity import MerkleTrees, audit_replica, find_corrupt_ranges
from shipmatch.llm.warc import GZIP_MAGIC, iter_extents, read_warc, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, count_shuffled_rows


@pytest.fixture(scope="module")
def master(spark, tmp_path_factory):
    rng = random.Random(1)
    archive_dir = tmp_path_factory.mktemp("master")
    write_warc(
        make_corpus_df(
            spark,
            "pages",
            [(n, f"https://{n}.example/", random_text(rng)) for n in range(3000)],
        ),
        str(archive_dir),
    )
    return archive_dir


def test_pages_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(random.Random(2), 50_000),
    ]
    pages = [
        (n, f"https://é.example/{n}?a=b:c", body) for n, body in enumerate(bodies)
    ] + [(None, None, "x")] * 2
    pages_df = make_corpus_df(
        spark, "pages", [*pages, (-1, "https://a.example/\r\nPage-ID: 5", "")]
    )
    manifest_df = write_warc(
        with_conflicting_columns(pages_df, "file", "offset"), f"{tmp_path}/an archive"
    )
    assert sum(count for _, count in manifest_df.collect()) == len(pages) + 1
    actual = rows(read_warc(spark, f"{tmp_path}/an archive"), "page_id", "url", "html")
    assert actual == [(-1, "https://a.example/%0D%0APage-ID:%205", ""), *pages]
    for path in tmp_path.glob("*/*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_strips_http_headers_from_response_records(spark, tmp_path):
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\ncaf\xe9"
    )
    warc_header = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    (tmp_path / "crawl 1%.warc.gz").write_bytes(
        gzip.compress(warc_header.encode() + block + b"\r\n\r\n")
    )
    assert rows(read_warc(spark, str(tmp_path)), "html") == [("café",)]


def test_decodes_transfer_encoding_content_encoding_and_charset(spark, tmp_path):
    def encode_chunked(body):
        return b"3;note=x\r\n%s\r\n%X\r\n%s\r\n0\r\nTrailer: x\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    def build_gzip_member(page_id, http_headers, body):
        block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
        warc_header = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nPage-ID: {page_id}\r\n"
        return gzip.compress(
            f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    page = "<p>café\r\n0\r\n\r\nand more</p>"
    meta_charset_page = "<META http-equiv=x content='text/html; charset=koi8-r'>мир"
    page_bytes = page.encode()
    cases = [
        ("Transfer-Encoding: chunked", encode_chunked(page_bytes), page),
        ("Transfer-Encoding: chunked", b"FF\r\ncut off", "cut off"),
        (
            "Transfer-Encoding: Chunked\r\nContent-Encoding: gzip",
            encode_chunked(gzip.compress(page_bytes)),
            page,
        ),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip, zstd",
            page_bytes,
            page,
        ),
        ("Content-Encoding: gzip", gzip.compress(page_bytes)[:-8], page),
        *(
            ("Content-Encoding: deflate", zlib.compress(page_bytes, wbits=wbits), page)
            for wbits in (15, -15)
        ),
        ("Content-Encoding: br", pa.compress(page_bytes, "brotli", asbytes=True), page),
        ("Content-Encoding: zstd", pa.compress(page_bytes, "zstd", asbytes=True), page),
        ("Content-Type: text/html", page.encode("utf-16"), page),
        (
            "Content-Type: text/html; charset=unheard-of",
            meta_charset_page.encode("koi8-r"),
            meta_charset_page,
        ),
        (
            "Content-Type: text/html; charset=undefined",
            page_bytes + b"\xff",
            page + "\ufffd",
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(build_gzip_member(n, *case[:2]) for n, case in enumerate(cases))
    )
    assert rows(read_warc(spark, str(tmp_path)), "page_id", "html") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_reader_and_audit_tolerate_malformed_numeric_headers(spark, tmp_path):
    record_template = "WARC/1.1\r\nWARC-Type: resource\r\nPage-ID: {0}\r\nContent-Length: {0}\r\n\r\nbody"
    members = (
        gzip.compress(record_template.format(value).encode())
        for value in ("", "12x", 2**63)
    )
    (tmp_path / "odd.warc.gz").write_bytes(b"".join(members))
    assert (
        rows(read_warc(spark, str(tmp_path)), "page_id", "html") == [(None, "body")] * 3
    )
    assert (
        rows(audit_replica(spark, str(tmp_path), str(tmp_path)), "status")
        == [("intact",)] * 3
    )


def test_extents_cover_every_byte_of_corrupt_files():
    rng = random.Random(3)
    members = [gzip.compress(rng.randbytes(size)) for size in (0, 50, 20_000, 50)]
    for corrupt_bytes in (
        b"",
        b"x",
        GZIP_MAGIC * 3,
        members[2][:9000],
        *(bytes(size) for size in range(8188, 8197)),
    ):
        content = (
            corrupt_bytes
            + members[0]
            + members[2]
            + corrupt_bytes
            + members[3]
            + corrupt_bytes
        )
        extents = list(iter_extents(io.BytesIO(content)))
        assert [extent.offset for extent in extents] + [len(content)] == [0] + [
            extent.offset + extent.length for extent in extents
        ]
        assert all(
            extent.sha256
            == hashlib.sha256(content[extent.offset :][: extent.length]).digest()
            for extent in extents
        )
        assert [
            len(extent.record) for extent in extents if extent.record is not None
        ] == [0, 20_000, 50]


def test_audit_locates_each_corruption_type(spark, master, tmp_path):
    replica = shutil.copytree(master, tmp_path / "replica")
    first_file, second_file, _ = sorted(replica.iterdir())
    records = [
        row
        for row in rows(read_warc(spark, str(master)), "file", "offset", "page_id")
        if row[0] == first_file.name
    ]
    content = bytearray(first_file.read_bytes())
    # The fifth byte of a gzip member is part of the timestamp, which the gzip checksum does not cover.
    for record_index, byte_offset in ((10, 4), (500, 99), (501, 0)):
        content[records[record_index][1] + byte_offset] ^= 1
    first_file.write_bytes(content[: records[-1][1]])
    second_file.write_bytes(second_file.read_bytes() + b"junk")

    audit_df = audit_replica(spark, str(master), str(replica))
    expected_statuses = {
        10: "altered",
        500: "unreadable",
        501: "missing",
        -1: "missing",
    }
    assert rows(
        audit_df.filter("status != 'intact'"), "file", "offset", "page_id", "status"
    ) == [
        *(
            (*records[record_index], status)
            for record_index, status in expected_statuses.items()
        ),
        (second_file.name, second_file.stat().st_size - 4, None, "unexpected"),
    ]
    assert audit_df.count() == 3000 + 3 + 1


def test_merkle_comparison_traverses_only_mismatched_subtrees(spark, master, tmp_path):
    replica = shutil.copytree(master, tmp_path / "replica")
    with max(replica.iterdir()).open("ab") as file:
        file.write(b"x")
    master_trees = MerkleTrees(spark, f"{tmp_path}/ours")
    replica_trees = MerkleTrees(spark, f"{tmp_path}/theirs")
    master_trees.build(str(master))
    replica_trees.build(str(replica))
    assert len(set(rows(master_trees.roots())) - set(rows(replica_trees.roots()))) == 1
    assert (
        count_shuffled_rows(
            spark, lambda: find_corrupt_ranges(master_trees, replica_trees).collect()
        )
        < 400
    )
    assert find_corrupt_ranges(master_trees, master_trees).isEmpty()


def test_empty_replica_reports_all_records_missing(spark, master, tmp_path):
    assert (
        write_warc(make_corpus_df(spark, "pages", []), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )
    assert rows(
        audit_replica(spark, str(master), str(tmp_path)).groupBy("status").count()
    ) == [("missing", 3003)]
