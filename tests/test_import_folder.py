"""Test reading and archiving files on disk, using Python's CSV reader as the reference parser."""

import csv
import io

import pytest
from pyspark.sql.functions import lit

from shipmatch.functions.delimited import NULL_MARKERS
from shipmatch.operators.exports import (
    EXPORT_COLUMNS,
    parse_parcel_records,
    unusable_files,
)
from shipmatch.plans.confirmation.intake import ingest_exports, retire
from shipmatch.scratch import materialize
from shipmatch.sources.import_folder import ImportFolder
from tests.messy import generate_messy_tables
from tests.support import ImportTestEnvironment, at, build_export_text, rows


def parse_export_with_python(content):
    """Return the three export columns of each record, or None if a required column is missing."""
    reader = csv.reader(
        io.StringIO(content.removeprefix("\ufeff"), newline=""), delimiter=";"
    )
    header, *records = [fields for fields in reader if fields] or [[]]
    if not set(EXPORT_COLUMNS) <= set(header):
        return None
    padded = [record + [""] * len(header) for record in records]
    values = [
        [record[header.index(column)] for column in EXPORT_COLUMNS] for record in padded
    ]
    return [
        [None if value in NULL_MARKERS else value for value in record]
        for record in values
    ]


@pytest.mark.parametrize(
    "bytes_per_task", [2**20, 700], ids=["whole files", "large files split"]
)
def test_parsed_records_match_python_csv_reader(spark, tmp_path, bytes_per_task):
    env = ImportTestEnvironment(spark, tmp_path / "a site é")
    files = {
        name: content
        for name, _, content in generate_messy_tables(seed=3)["export_files"]
    }
    edge_cases = [
        '1;"a\n\n;b""\r\nc";x',
        '5" disk;a""b;c\\',
        '"\n";"\n";"\n"',
        '"x"y;"";"NA"',
        "",
        '2;";";" z "',
    ]
    for name in ("big [1] +%41 é.csv", "_big.csv", ".b:g.csv"):
        files[name] = "\ufeff" + build_export_text(*edge_cases * 60)
    for name, content in files.items():
        env.land(name, content)
    export_names = [name for name in files if name.endswith(".csv") and "/" not in name]
    expected = {name: parse_export_with_python(files[name]) for name in export_names}

    folder = ImportFolder(spark, env.folder.folder.path, bytes_per_task)
    raw_df = materialize(folder.raw_records(materialize(folder.listing())))
    assert rows(
        parse_parcel_records(raw_df), "source_file", "source_row", *EXPORT_COLUMNS
    ) == [
        (name, row_number, *record)
        for name in sorted(expected)
        for row_number, record in enumerate(expected[name] or [], 1)
    ]
    assert rows(unusable_files(raw_df), "source_file") == [
        (name,) for name in sorted(expected) if expected[name] is None
    ]


@pytest.mark.parametrize("bytes_per_task", [2**20, 7])
def test_split_size_does_not_affect_end_of_file_edge_cases(
    spark, tmp_path, bytes_per_task
):
    env = ImportTestEnvironment(spark, tmp_path)
    env.land("return.csv", "\ufeff\n \r\n" + build_export_text('"é\n";2;1234AB\r'))
    env.land("open.csv", build_export_text("1;1;x", '2;"never closed;x', "3;3;x"))
    env.land("open header.csv", '"' + build_export_text("1;1;x"))
    env.land("blank.csv", "\n" * 20)
    folder = ImportFolder(spark, env.folder.folder.path, bytes_per_task)
    raw_df = materialize(folder.raw_records(materialize(folder.listing())))
    assert rows(parse_parcel_records(raw_df), "source_row", *EXPORT_COLUMNS) == [
        (1, "é\n", "2", "1234AB\r")
    ]
    assert rows(unusable_files(raw_df), "source_file", "header", "reason") == [
        ("blank.csv", None, "missing_columns"),
        ("open header.csv", None, "open_quote"),
        ("open.csv", None, "open_quote"),
    ]


def test_invalid_files_and_references_are_quarantined(spark, tmp_path):
    env = ImportTestEnvironment(spark, tmp_path)
    env.land("good.csv", build_export_text("01;100;0640", "02;sample;0640"))
    env.land("short.csv", "recipient_zip;parcel_number\n1;2")
    valid_df = ingest_exports(env.folder, env.workspace, 1)
    assert rows(valid_df, "parcel_number", "order_number", "landed_at") == [
        ("01", 100, at())
    ]
    assert rows(
        env.workspace.invalid_references.read(), "source_file", "source_row"
    ) == [("good.csv", 2)]
    unusable_df = env.workspace.unusable_files.read_run(1)
    assert rows(unusable_df) == [
        (
            "short.csv",
            "recipient_zip;parcel_number",
            "parcel_reference1",
            "missing_columns",
        )
    ]


def test_retire_moves_only_listed_files_and_resumes_after_interruption(spark, tmp_path):
    env = ImportTestEnvironment(spark, tmp_path)
    for name in ("a.csv", "b.csv", "rewritten.csv", "notes.txt", "old/a.csv"):
        env.land(name, build_export_text("01;1;x"))
    env.land("empty.csv", "")
    listing_df = materialize(env.folder.listing())
    env.land("late.csv", build_export_text("02;2;x"), at(seconds=1))
    ingest_exports(env.folder, env.workspace, 1, listing=listing_df)

    single_file_df = env.workspace.listings.read_run(1).filter("source_file = 'a.csv'")
    env.folder.retire(
        single_file_df.withColumn("destination", lit("archive/run_id=1")),
        env.workspace.folder,
    )
    env.land("a.csv", build_export_text("03;3;x"), at(hours=1))
    env.land("rewritten.csv", build_export_text("04;4;x"), at(hours=1))

    assert retire(env.folder, env.workspace, 1) == 2
    assert env.files("workspace/archive") == ["run_id=1/a.csv", "run_id=1/b.csv"]
    assert (
        tmp_path / "workspace/archive/run_id=1/a.csv"
    ).read_text() == build_export_text("01;1;x")
    assert env.files("workspace/quarantine") == ["run_id=1/empty.csv"]
    assert env.files("import") == [
        "a.csv",
        "late.csv",
        "notes.txt",
        "old/a.csv",
        "rewritten.csv",
    ]
    assert rows(ingest_exports(env.folder, env.workspace, 2), "parcel_number") == [
        ("02",),
        ("03",),
        ("04",),
    ]
