"""End-to-end tests for the confirmation job, including interruptions and reruns."""

import json

import pytest

from shipmatch.cli import main
from shipmatch.errors import InvalidInputError
from shipmatch.plans.confirmation.audit import audit_report, build_audit_rows
from shipmatch.plans.confirmation.lookups import write_lookup_list
from shipmatch.plans.confirmation.outbox import Outbox, outbox_resume
from shipmatch.plans.confirmation.run import ReplayRun
from shipmatch.plans.confirmation.sender import RecordedAnswers
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.sources.call_logs import append_log, read_log
from shipmatch.sources.folders import Folder
from shipmatch.sources.reports import write_reports
from shipmatch.streaming.arrivals import ExportIntake
from shipmatch.streaming.confirmations import confirm_arrivals
from tests.support import (
    NOON,
    ImportTestEnvironment,
    Stopped,
    at,
    build_export_text,
    remove_last_checkpoint_commit,
    header,
    line,
    parcel,
    read_reports,
    request,
    rows,
    status,
    stop,
    write_tables,
)

ORDERS = {
    "order_headers": [header("1"), header("2"), header("3")],
    "order_lines": [line("1", "i1"), line("2", "i2"), line("3", "i3")],
}


def test_interrupted_run_completes_on_rerun(spark, tmp_path, monkeypatch):
    logs = {
        "submit_responses": [request(1, "i1", "p1"), request(2, "i2")],
        "status_responses": [
            status(1, "p1", "i1", "PENDING"),
            status(2, "p1", "i1", asked=at(hours=1)),
        ],
    }
    env = ImportTestEnvironment(spark, tmp_path, **ORDERS, **logs)
    env.land(
        "a.csv",
        build_export_text("01;1;1234AB", "02;2;1234AB", ";3;1234AB", "04;4;1234AB"),
    )
    workspace = env.workspace

    for table in (workspace.outbox.requests, workspace.failed_calls):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(table, "write", stop)
            env.run(7).confirm_and_audit(RecordedAnswers(env.inputs()), NOON)
        assert "a.csv" in env.files("import")
        env.land("later.csv", build_export_text("03;3;1234AB"))
    path_args = [
        "--data",
        env.data,
        "--import-folder",
        f"{tmp_path}/import",
        "--workspace",
        f"{tmp_path}/workspace",
    ]
    main(
        [
            "run",
            *path_args,
            "--run-id",
            "7",
            "--recorded",
            "--run-time",
            NOON.isoformat(),
        ]
    )

    assert env.outbox() == [("i1", "01", 7), ("i2", "02", 7)]
    assert rows(workspace.outbox.withheld.read(), "order_orderitemid", "reason") == [
        ("i3", "no_parcel_number")
    ]
    assert rows(workspace.unmatched_parcels.read(), "parcel_number", "reason") == [
        ("04", "unknown_order")
    ]
    assert rows(workspace.lookup_list.read(), "path") == [
        ("/shared/process-status/p1",)
    ]
    assert rows(workspace.failed_calls.read(), "subject", "reason") == [
        ("i2", "http_error")
    ]
    assert read_reports(tmp_path / "workspace/reports") == {
        "tt_Demo_Mon Feb  2 12-00-00 2026.csv": [
            ["entityId", "status", "orderid", "order_orderitemid", "parcel_number"],
            ["i1", "PENDING", "1", "i1", "01"],
        ]
    }
    assert (env.files("import"), env.files("workspace/archive")) == (
        ["later.csv"],
        ["run_id=7/a.csv"],
    )


def test_replay_confirms_parcel_that_arrived_before_its_order(spark, tmp_path):
    env = ImportTestEnvironment(spark, tmp_path)
    env.land("a.csv", build_export_text("01;1;1234AB"))
    assert env.run(1).confirm().isEmpty()
    updated_inputs = Inputs(spark, write_tables(tmp_path / "later", **ORDERS))
    ReplayRun(updated_inputs, env.folder, env.workspace, run_id=2).confirm()
    assert env.outbox() == [("i1", "01", 2)]


def test_empty_folder_returns_empty_outbox_with_full_schema(spark, tmp_path):
    requests_df = ImportTestEnvironment(spark, tmp_path, **ORDERS).run(1).confirm()
    assert requests_df.isEmpty() and {"shop_key", "parcel_number", "body"} <= set(
        requests_df.columns
    )


@pytest.mark.parametrize(
    ("tables", "content"),
    [
        ({"shop_list": [("demo,unknown",)]}, build_export_text()),
        (
            {"order_headers": [header("x")], "order_lines": [line("x", "i1")]},
            build_export_text(),
        ),
        ({}, "parcel_number\n1"),
    ],
    ids=["settings", "order id", "file"],
)
def test_strict_run_fails_before_writing(spark, tmp_path, tables, content):
    env = ImportTestEnvironment(spark, tmp_path, **tables)
    env.land("a.csv", content)
    with pytest.raises(InvalidInputError):
        env.run(1, strict=True).confirm()
    assert (env.files("import"), env.files("workspace")) == (["a.csv"], [])


def test_stream_confirms_items_once_from_first_file_with_complete_best_match(
    spark, tmp_path
):
    headers = [header("1"), header("2"), header("3", placed=at(days=1))]
    lines = [line("1", "i1"), line("2", "twice"), line("3", "twice"), line("4", "new")]
    env = ImportTestEnvironment(
        spark, tmp_path, order_headers=headers, order_lines=lines
    )
    env.land(
        "z.csv",
        build_export_text("z1;1;1234AB", "z2;2;1234AB", ";3;1234AB", "z4;4;1234AB"),
    )
    env.land("b.csv", build_export_text("b1;1;1234AB", "b2;2;1234AB"), at(days=30))
    confirm_arrivals(env.inputs, env.folder, env.workspace)
    assert env.outbox() == [("i1", "z1", 0), ("twice", "b2", 0)]

    remove_last_checkpoint_commit(tmp_path / "workspace")
    env.data = write_tables(
        tmp_path / "later", order_headers=[*headers, header("4")], order_lines=lines
    )
    env.land("z.csv", build_export_text("again;4;1234AB"), at(days=31))
    env.land("c.csv", build_export_text("c1;1;1234AB", "c4;4;1234AB"), at(days=32))
    confirm_arrivals(env.inputs, env.folder, env.workspace)
    assert env.outbox() == [("i1", "z1", 0), ("new", "again", 1), ("twice", "b2", 0)]
    assert env.files("import") == []


def test_stream_consumes_batch_with_only_hidden_or_reused_filename(spark, tmp_path):
    env = ImportTestEnvironment(spark, tmp_path, **ORDERS)
    for name, record in (
        ("export.csv", "01;1;1234AB"),
        ("_b.csv", ";3;1234AB"),
        ("export.csv", "02;2;1234AB"),
    ):
        env.land(name, build_export_text(record))
        confirm_arrivals(env.inputs, env.folder, env.workspace)
        assert env.files("import") == []
        remove_last_checkpoint_commit(tmp_path / "workspace")
    assert env.outbox() == [("i1", "01", 0), ("i2", "02", 2)]
    assert rows(
        env.workspace.outbox.withheld.read(), "order_orderitemid", "source_file"
    ) == [("i3", "_b.csv")]


def test_each_delivery_of_a_filename_is_numbered_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    env = ImportTestEnvironment(spark, tmp_path)
    intake = ExportIntake(env.folder, env.workspace)
    env.land("export.csv", build_export_text("01;x;1234AB"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        patch.setattr(env.folder, "retire", stop)
        intake.catch_up()
    intake.catch_up()
    for content in ("", build_export_text("01;x;1234AB")):
        env.land("export.csv", content)
        intake.catch_up()
    assert rows(intake.read(), "delivery_no", "parcel_number", "order_number") == [
        (1, "01", None),
        (3, "01", None),
    ]
    assert env.files("workspace/archive") == [
        "run_id=0/export.csv",
        "run_id=2/export.csv",
    ]


def test_outbox_queue_and_resume_are_idempotent(spark, tmp_path):
    log = [request(1, "i1", "p1"), request(2, "i1"), request(3, "i2")]
    data_dir = write_tables(
        tmp_path,
        **ORDERS,
        parcels=[parcel(f"0{n}", str(n)) for n in (1, 2, 3)],
        submit_responses=log,
    )
    matches_df = materialize(Inputs(spark, data_dir).matches)
    outbox = Outbox(spark, f"{tmp_path}/out")

    def read_outbox():
        return rows(
            spark.read.parquet(f"{tmp_path}/out/outbox"), "run_id", "order_orderitemid"
        )

    outbox.queue(matches_df.filter("order_number = 3"), 1)
    outbox.queue(matches_df.filter("order_number < 3"), 1)
    outbox.queue(matches_df, 2)
    assert read_outbox() == [(1, "i1"), (1, "i2"), (2, "i3")]
    for _ in range(2):
        outbox_resume(spark, data_dir, f"{tmp_path}/out")
        assert read_outbox() == [(1, "i1"), (1, "i2"), (2, "i3"), (3, "i2"), (3, "i3")]


def test_log_round_trips_and_lookup_list_deduplicates_processes(spark, tmp_path):
    log = [
        request(2, "i1", "p", at(microseconds=7), "007"),
        request(1, "i2", "p", at(days=1), "007"),
    ]
    log += [request(3, "i3", "p", shop=""), *[request(4, "i4", shop="refused")] * 2]
    append_log(
        Inputs(spark, write_tables(tmp_path, submit_responses=log)).table(
            "submit_responses"
        ),
        f"{tmp_path}/log",
    )
    log_df = read_log(spark, f"{tmp_path}/log", "submit_responses")
    assert rows(log_df) == sorted(log)
    assert rows(
        write_lookup_list(log_df, str(tmp_path), 1), "shop_key", "request_id"
    ) == [("", 3), ("007", 2)]
    assert not (tmp_path / "lookup_list/run_id=1/shop_key=refused").exists()
    assert rows(
        spark.read.parquet(f"{tmp_path}/refused_requests"), "request_id", "reason"
    ) == [(4, "http_error")]


def test_reports_round_trip_and_overwrite_same_run(spark, tmp_path):
    body = r'{"entityId":"i1","Status":" a\"b\\, \r\nc\r ","status":"007","orderid":{"z": [1.50], "a.b": null}}'
    lookups = [
        (1, 1, "demo", "p", NOON, 1, 200, body),
        (2, 1, "silent", "p", NOON, 1, 404, "{}"),
    ]
    data_dir = write_tables(
        tmp_path, **ORDERS, parcels=[parcel("0051", "1")], status_responses=lookups
    )
    audit_report(spark, data_dir, f"{tmp_path}/reports", run_time=NOON)
    audit_report(spark, data_dir, f"{tmp_path}/reports")
    assert read_reports(tmp_path / "reports") == {
        "tt_Demo_Mon Mar  2 06-00-00 2026.csv": [
            [
                "Status",
                "entityId",
                "orderid",
                "status",
                "orderid",
                "order_orderitemid",
                "parcel_number",
            ],
            [
                ' a"b\\, \r\nc\r ',
                "i1",
                '{"z":[1.50],"a.b":null}',
                "007",
                "1",
                "i1",
                "0051",
            ],
        ]
    }


def test_report_includes_all_json_keys_of_its_shop_and_uses_same_layout_at_any_size(
    spark, tmp_path
):
    wide_body = {f"a{n:04}": str(n) for n in range(1500)}
    lookups = [status(n, "p", f"i{n}") for n in range(9)] + [
        (9, 1, "wide/shop", "p", NOON, 1, 200, json.dumps(wide_body))
    ]
    inputs = ImportTestEnvironment(spark, tmp_path, status_responses=lookups).inputs()
    audit_df = materialize(
        build_audit_rows(
            inputs.table("status_responses"), inputs.matches, inputs.shops, NOON, "x_"
        )
    )
    write_reports(audit_df, Folder(spark, f"{tmp_path}/reports"), 1, rows_per_part=4)

    demo_report, wide_report = (
        report for _, report in sorted(read_reports(tmp_path / "reports").items())
    )
    assert [record[:-3] for record in demo_report] == [
        ["entityId", "status"],
        *([f"i{n}", "SUCCESS"] for n in range(9)),
    ]
    assert dict(zip(wide_report[0][:-3], wide_report[1])) == wide_body
    parts = sorted(
        (part.parent.name[:6], part.name)
        for part in tmp_path.glob("reports/run_id=1/*/*.csv/*")
    )
    assert parts == [
        *(("x_Demo", f"part-0000{n}.csv") for n in range(3)),
        ("x_wide", "part-00000.csv"),
    ]
