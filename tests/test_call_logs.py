"""Test loading and compacting call logs stored as many small files."""

import gzip
import json

import pytest

from shipmatch.plans.registers.call_archive import CallArchive
from shipmatch.sources.call_logs import ORIGIN_COLUMNS, load_log, read_log
from shipmatch.sources.tables import SCHEMAS, column_names
from tests.support import at, request, rows, collect_task_metrics

LOG_TABLE = "submit_responses"


def entry(number):
    record = dict(
        zip(
            column_names(SCHEMAS[LOG_TABLE]),
            request(number, f"é\u2028{number}", "p", at(microseconds=7)),
        )
    )
    return json.dumps(
        record, default=lambda timestamp: timestamp.isoformat(), ensure_ascii=False
    ).encode()


def land(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def test_compaction_uses_far_fewer_tasks_than_run_directories(spark, tmp_path):
    land(
        tmp_path / "landing" / LOG_TABLE,
        {f"run={n}/calls.json": entry(n) for n in range(2000)},
    )
    archive = CallArchive(spark, f"{tmp_path}/archive")
    assert (
        len(collect_task_metrics(spark, lambda: archive.fold(f"{tmp_path}/landing")))
        < 1000
    )
    assert rows(archive.read(), "call_id", "copies") == [(n, 1) for n in range(2000)]
    assert not list(tmp_path.glob("landing/**/*.json"))


@pytest.mark.parametrize("bytes_per_range", [50, len(entry(0)) + 1, 10_000])
def test_load_log_reads_each_entry_once_regardless_of_split_size(
    spark, tmp_path, bytes_per_range
):
    files = {
        "a.json": b"\n".join(map(entry, range(5))),
        "run=1/deep/50% +.json": b"\xef\xbb\xbf"
        + entry(5)
        + b"\r\n \r\n"
        + entry(5)
        + b"\r\n",
        "run=1/packed.json.gz": gzip.compress(entry(6) + b"\n" + entry(7)),
        "run=1/.unfinished": entry(8),
        "_temporary/b.json": entry(9),
        "empty.json": b"",
    }
    land(tmp_path, files)
    log_df = load_log(spark, str(tmp_path), LOG_TABLE, bytes_per_range=bytes_per_range)
    assert rows(log_df, "request_id") == [(n,) for n in (0, 1, 2, 3, 4, 5, 5, 6, 7)]
    assert rows(log_df.drop(*ORIGIN_COLUMNS)) == rows(
        read_log(spark, str(tmp_path), LOG_TABLE)
    )
    assert {file for (file,) in rows(log_df, "file")} == set(list(files)[:3])


def test_load_log_fails_on_malformed_record(spark, tmp_path):
    # The truncated line is synthetic test data.
    land(tmp_path, {"a.json": entry(1) + b"\n" + entry(2)[:-9]})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_log(spark, str(tmp_path), LOG_TABLE)
