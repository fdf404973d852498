"""Tests that persisted tables give the same result when loads are split, replayed or interrupted."""

import pytest
from pyspark.sql.functions import col

from shipmatch.definitions import definition
from shipmatch.plans.inputs import Inputs
from shipmatch.plans.registers.audit_history import AuditHistory
from shipmatch.plans.registers.call_archive import CallArchive
from shipmatch.plans.registers.headers import HeaderSnapshot
from shipmatch.plans.registers.ledger import ItemLedger
from shipmatch.plans.registers.parcels import ParcelRegister
from shipmatch.plans.registers.waiting import early_parcel_replay
from shipmatch.sources.call_logs import append_log
from shipmatch.sources.store import KeyedTable, RunTable
from tests.support import (
    Stopped,
    assert_equals_sql,
    at,
    header,
    line,
    parcel,
    request,
    rows,
    status,
    stop,
    write_tables,
)


def test_failed_overwrite_preserves_existing_run(spark, tmp_path):
    table = RunTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 1)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(spark.range(9).selectExpr("8 div (8 - id) AS id"), 1)
    assert (
        rows(table.read())
        == rows(spark.read.parquet(str(tmp_path)))
        == [(0, 1), (1, 1)]
    )


def test_overwrite_recovers_from_crash_between_renames(spark, tmp_path, monkeypatch):
    table = RunTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 1)
    rename = table.folder.rename
    monkeypatch.setattr(
        table.folder,
        "rename",
        lambda src, dst: stop() if dst == "run_id=1" else rename(src, dst),
    )
    with pytest.raises(Stopped):
        table.write(spark.range(5, 6), 1)
    assert rows(RunTable(spark, str(tmp_path), "id bigint").read()) == [(5, 1)]


def test_keyed_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shipmatch.sources.store.RUNS_BEFORE_COMPACTING", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    for value in range(4):
        table.upsert(spark.sql(f"SELECT {value % 2} AS key, {value} AS value"))
    assert (table.snapshots.run_ids(), rows(table.read())) == ([3], [(0, 2), (1, 3)])


def test_call_archive_ingests_each_file_once_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def write_landing_log(*entries):
        log_df = Inputs(
            spark, write_tables(tmp_path / "data", submit_responses=entries)
        ).table("submit_responses")
        append_log(log_df, f"{tmp_path}/landing/submit_responses")

    archive = CallArchive(spark, f"{tmp_path}/archive")
    empty_body = (*request(1, "a")[:-1], "")
    write_landing_log(empty_body, empty_body, request(2, "b", sent=at(days=1)))
    archive.fold(f"{tmp_path}/landing")
    unaffected_files = sorted(tmp_path.glob("archive/days/call_date=2026-02-03/*"))

    write_landing_log(empty_body, request(3, "c", sent=at(days=2, microseconds=7)))
    publish = archive.days.publish
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            archive.days, "publish", lambda staged, day: publish(staged, day) or stop()
        )
        archive.fold(f"{tmp_path}/landing")
    for _ in range(2):
        archive.fold(f"{tmp_path}/landing")
        actual = rows(
            archive.read(), "call_id", "copies", "called_at", col("body") == ""
        )
        assert actual == [
            (1, 3, at(), True),
            (2, 1, at(days=1), False),
            (3, 1, at(days=2, microseconds=7), False),
        ]
    assert (
        sorted(tmp_path.glob("archive/days/call_date=2026-02-03/*")) == unaffected_files
    )
    assert (
        len(list(tmp_path.glob("landing/**/*.json"))),
        len(list(tmp_path.glob("archive/**/*.json"))),
    ) == (0, 2)


def test_audit_history_loads_each_report_once_using_its_own_csv_header(spark, tmp_path):
    filename = "tt_A_%2F1%_Mon Feb  2 12-00-00 2026.csv"
    order_columns = "orderid,order_orderitemid,parcel_number"
    files = {
        f"shop_key=a/{filename}/part-00000.csv": f'Status,orderid,status,z,{order_columns}\n1,2," NA\r\n""",,7,i,007\n',
        f"b+/{filename}": f"entityId,{order_columns}\ne,,,\ne,,,\n",
        f"ragged/{filename}": f"status,{order_columns}\nx,1,2,3\n4\n",
        f"foreign/{filename}": "a,b,c\n1,2,3\n",
        "b+/notes.txt": "",
    }
    for path, content in files.items():
        (tmp_path / "all reports" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "all reports" / path).write_bytes(content.encode())
    history = AuditHistory(spark, f"{tmp_path}/history")
    for _ in range(2):
        history.load(f"{tmp_path}/all reports")
    assert rows(history.read().drop("file", "process_status_id", "error_message")) == [
        (
            "a",
            "A_/1%",
            at(),
            7,
            "i",
            "007",
            None,
            ' NA\r\n"',
            "Status,orderid",
            '{"Status":"1","orderid":"2"}',
        ),
        *[("b+", "A_/1%", at(), None, None, None, "e", None, "", "{}")] * 2,
    ]
    assert rows(history.set_aside.read(), "file") == [
        ("b+/notes.txt",),
        (f"foreign/{filename}",),
        (f"ragged/{filename}",),
    ]


def test_compaction_preserves_rows(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema))
    table.upsert(spark.createDataFrame([(None, 2)], schema))
    table.compact()
    assert rows(table.read()) == [("a", 1), ("b", 1), (None, 2)]
    table.upsert(spark.createDataFrame([("b", 3)], schema))
    assert rows(table.read()) == [("a", 1), ("b", 3), (None, 2)]


def test_parcel_register_merge_is_idempotent(spark, tmp_path, monkeypatch):
    def create_parcels_df(name, *parcels):
        return Inputs(spark, write_tables(tmp_path / name, parcels=parcels)).table(
            "parcels"
        )

    early, late = at(hours=1), at(days=1)
    register = ParcelRegister(spark, f"{tmp_path}/register")
    register.create(
        create_parcels_df(
            "history",
            parcel("1", "x", "old", file="z.csv"),
            parcel("2", None),
            parcel(None, "x"),
        )
    )
    initial_rows = rows(register.read())
    incoming_df = create_parcels_df(
        "arrived",
        parcel("1", "x", None),
        parcel("3", "x", "later", landed=late),
        parcel("3", "x"),
    )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(register.entries, "upsert", stop)
        register.merge(incoming_df)
    assert rows(register.read()) == initial_rows
    for _ in range(2):
        register.merge(incoming_df)
        assert rows(register.read()) == [
            ("1", "x", None, 2, early, early, "updated"),
            ("2", None, "1234AB", 1, early, early, "kept"),
            ("3", "x", "later", 2, early, late, "inserted"),
        ]
    assert rows(register.unnumbered.read(), "parcel_reference1") == [("x",)]


def test_late_or_duplicate_changes_do_not_overwrite_newer_headers(
    spark, messy_dir, tmp_path
):
    inputs = Inputs(spark, messy_dir)
    snapshot = HeaderSnapshot(spark, str(tmp_path))
    changes_df = inputs.table("order_changes")
    snapshot.create(inputs.table("order_headers"))
    for batch_filter in (
        "changed_at >= '2026-02-20'",
        "changed_at < '2026-02-20'",
        "change_id < 500",
    ):
        snapshot.apply(changes_df.filter(batch_filter))
    assert_equals_sql(snapshot.read(), messy_dir, definition("changed_headers"))
    assert rows(snapshot.quarantine.read().drop("run_id")) == rows(
        changes_df.filter("orderid IS NULL").distinct()
    )


def test_ledger_handles_status_responses_arriving_before_or_after_their_request(
    spark, tmp_path
):
    ledger = ItemLedger(spark, f"{tmp_path}/ledger")

    def load_batch(name, requests, statuses):
        inputs = Inputs(
            spark,
            write_tables(
                tmp_path / name, submit_responses=requests, status_responses=statuses
            ),
        )
        ledger.load(inputs.table("submit_responses"), inputs.table("status_responses"))
        return rows(ledger.read(), "order_orderitemid", "attempts", "accepted", "state")

    requests = [request(1, "a", "pa"), request(2, "b"), request(3, "c", "pc")]
    first_batch = requests, [status(1, "pb", "b"), status(2, "pc", "c")]
    second_batch = [request(4, "b", "pb"), request(2, "b")], [
        status(3, "pa", "a"),
        status(4, "pc", "c", "FAILURE", at()),
    ]
    assert load_batch("first", *first_batch) == [
        ("a", 1, 1, "pending"),
        ("b", 1, 0, "refused"),
        ("c", 1, 1, "confirmed"),
    ]
    expected = [
        ("a", 1, 1, "confirmed"),
        ("b", 2, 1, "confirmed"),
        ("c", 1, 1, "failed"),
    ]
    assert load_batch("second", *second_batch) == expected
    assert load_batch("replay", *first_batch) == expected


def test_pending_parcel_is_matched_after_its_export_is_removed(spark, tmp_path):
    before_dir = write_tables(
        tmp_path / "before", parcels=[parcel("01", "1", landed=at(seconds=-90.5))]
    )
    after_dir = write_tables(
        tmp_path / "after", order_headers=[header("1")], order_lines=[line("1", "a")]
    )
    assert early_parcel_replay(spark, before_dir, f"{tmp_path}/waiting").isEmpty()
    assert rows(early_parcel_replay(spark, after_dir, f"{tmp_path}/waiting")) == [
        ("demo", "a", 1, "01", "a.csv", 1, 90)
    ]
