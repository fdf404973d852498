"""Test the command-line interface."""

import pytest

from shipmatch.cli import main
from tests.support import header, line, parcel, rows, write_table, write_tables


def test_list_prints_reports_with_descriptions(capsys):
    main(["list"])
    assert "shipment_match: The tracking number" in capsys.readouterr().out


def test_report_accepts_arguments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_headers=[header("1")], order_lines=[line("1", "a")]
    )
    main(
        [
            "report",
            "backlog_aging",
            "--data",
            data_dir,
            "--set",
            "run_time=2026-02-05",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "reason", "age_band") == [
        ("no_parcel", "2-6")
    ]


def test_stream_writes_output_table_to_store(spark, tmp_path):
    write_table(
        tmp_path / "parcels.parquet" / "1.parquet", "parcels", [parcel("01", "1")]
    )
    main(
        [
            "stream",
            "parcel_dedup",
            "--data",
            str(tmp_path),
            "--landing",
            str(tmp_path),
            "--store",
            f"{tmp_path}/job",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/job/parcels")) == [
        ("01", 1, "1234AB", 0)
    ]


def test_run_requires_explicit_send_mode():
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--data",
                "a",
                "--import-folder",
                "b",
                "--workspace",
                "c",
                "--run-id",
                "1",
            ]
        )
