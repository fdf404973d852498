"""Tests for the sender against an in-process fake marketplace API. All tokens and secrets are dummy values."""

import base64
import io
import json
import time
import uuid
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from shipmatch.functions.times import EPOCH
from shipmatch.operators.calls import get_accepted_processes
from shipmatch.plans.confirmation.sender import STATUS_CALL, SUBMIT_CALL, Sender
from shipmatch.scratch import materialize
from shipmatch.session import overridden
from shipmatch.sources.marketplace import MEDIA_TYPE, Marketplace, ShopConnection
from shipmatch.streaming.confirmations import confirm_arrivals
from shipmatch.workers import register_pickle_by_value
from tests.support import (
    NOON,
    ImportTestEnvironment,
    at,
    build_export_text,
    header,
    line,
    parcel,
    read_reports,
    request,
    rows,
    count_shuffled_rows,
    collect_task_metrics,
)

requests = pytest.importorskip("requests")
register_pickle_by_value(__name__)

API = "https://api.invalid"
LOGIN = "https://login.invalid/token"
TWO_SHOP_TABLES = {
    "shop_list": [("demo,other",)],
    "shops": [("demo", "d,secret,Demo,D"), ("other", "o,wrong,Other,O")],
}


class FakeMarketplace(requests.adapters.BaseAdapter):
    """Fake HTTP adapter that records each successful API call as a file in ``seen``, as calls span several processes.

    ``faults`` maps an item or process ID to an exception type to raise, or to the status codes for its first calls.
    """

    def __init__(self, seen, faults):
        self.seen = seen
        self.faults = faults
        self.connection = uuid.uuid4().hex

    def send(self, req, **_):
        if req.url == LOGIN:
            client_id, secret = (
                base64.b64decode(req.headers["Authorization"].split()[1])
                .decode()
                .split(":")
            )
            return (
                self.answer(200, access_token=f"{client_id}-{uuid.uuid4()}")
                if secret == "secret"
                else self.answer(200)
            )
        resource_id = (
            json.loads(req.body)["orderItems"][0]["orderItemId"]
            if req.body
            else req.url.rpartition("/")[2]
        )
        if isinstance(fault := self.faults.get(resource_id), type):
            raise fault
        if fault:
            return self.answer(fault.pop(0))
        started_at = time.monotonic()
        time.sleep(0.002)
        record = {
            "subject": resource_id,
            "connection": self.connection,
            "span": [started_at, time.monotonic()],
            **req.headers,
        }
        (self.seen / uuid.uuid4().hex).write_text(json.dumps(record))
        if req.method == "PUT":
            return self.answer(202, processStatusId=f"p-{resource_id}")
        return self.answer(
            200, entityId=resource_id.removeprefix("p-"), status="SUCCESS"
        )

    def answer(self, status_code, **body):
        response = requests.Response()
        response.status_code, response.raw, response.encoding = (
            status_code,
            io.BytesIO(json.dumps(body).encode()),
            "utf-8",
        )
        return response

    def close(self):
        pass


class FakeClock:
    def __init__(self):
        self.seconds = (NOON - EPOCH).total_seconds()

    def now(self):
        return self.seconds

    def sleep(self, seconds):
        self.seconds += seconds


def fake_session(seen, faults, shop_key):
    session = requests.Session()
    session.mount("https://", FakeMarketplace(seen, faults))
    return session


def marketplace(tmp_path, **faults):
    (tmp_path / "seen").mkdir(exist_ok=True)
    clock = FakeClock()
    return Marketplace(
        API,
        LOGIN,
        partial(fake_session, tmp_path / "seen", faults),
        clock.now,
        clock.sleep,
    )


def read_recorded_calls(tmp_path):
    calls = (json.loads(path.read_text()) for path in (tmp_path / "seen").iterdir())
    return sorted(calls, key=lambda call: call["span"])


def test_interrupted_delivery_resumes_and_sends_sequentially_within_each_order(
    spark, tmp_path
):
    orders = [str(number) for number in range(1, 9)]
    items = [
        line(order, f"i{order}x{n}")
        for order in orders
        for n in range(130 if order == "1" else 4)
    ]
    tables = {
        "order_headers": list(map(header, orders)),
        "parcels": [parcel(order, order) for order in orders],
    }
    env = ImportTestEnvironment(
        spark, tmp_path, order_lines=items, **tables, **TWO_SHOP_TABLES
    )
    env.workspace.outbox.queue(materialize(env.inputs().matches), 1)
    queued_df = env.workspace.outbox.requests.read()

    # Use a single lane so that the injected failure cannot kill another task mid-request.
    failing_sender = Sender(
        env.inputs(), marketplace(tmp_path, i1x90=MemoryError), f"{tmp_path}/sender"
    )
    with pytest.raises(PythonException):
        failing_sender.deliver(queued_df.filter("order_number < 3"), 1)
    sender = Sender(
        env.inputs(), marketplace(tmp_path), f"{tmp_path}/sender", requests_per_lane=3
    )
    assert sender.deliver(queued_df.filter("order_number < 3"), 1).count() == 130 + 4
    assert sender.deliver(queued_df, 2).count() == 6 * 4

    calls = read_recorded_calls(tmp_path)
    log = rows(sender.log(SUBMIT_CALL), "order_orderitemid", "request_id")
    assert (
        sorted(call["subject"] for call in calls)
        == [item for item, _ in log]
        == sorted(item[1] for item in items)
    )
    assert len({request_id for _, request_id in log}) == len(log)
    assert all(
        call["Authorization"].startswith("Bearer d-") and call["Accept"] == MEDIA_TYPE
        for call in calls
    )
    for order in orders:
        spans = [
            call["span"] for call in calls if call["subject"].startswith(f"i{order}x")
        ]
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(spans))


def test_polling_waits_uses_six_connections_and_logs_failures(spark, tmp_path):
    log = [request(n, f"i{n}", f"p{n}", sent=at(seconds=n)) for n in range(60)] + [
        request(99, "i", "p", shop="other")
    ]
    inputs = ImportTestEnvironment(
        spark, tmp_path, submit_responses=log, **TWO_SHOP_TABLES
    ).inputs()
    sender = Sender(
        inputs, marketplace(tmp_path, p7=requests.ConnectionError), f"{tmp_path}/sender"
    )
    responses_df = sender.poll(get_accepted_processes(inputs.requests), 1)
    expected = [("p", None), *((f"p{n}", None if n == 7 else 200) for n in range(60))]
    assert rows(responses_df, "process_status_id", "http_status") == sorted(expected)
    polled_at = dict(rows(responses_df, "process_status_id", "asked_at"))
    assert all(
        at(seconds=n + 30) <= polled_at[f"p{n}"] <= at(seconds=59 + 30)
        for n in range(60)
    )
    assert len({call["connection"] for call in read_recorded_calls(tmp_path)}) == 6


def test_every_call_is_logged_with_http_status_or_skip_reason(spark, tmp_path):
    log = [
        request(n, "i", process_id)
        for n, process_id in enumerate(["expired", "refused", "../a b?", ".."])
    ]
    log += [
        request(8, "i", "tokenless", shop="other"),
        request(9, "i", "stranger", shop="unknown"),
    ]
    inputs = ImportTestEnvironment(
        spark, tmp_path, submit_responses=log, **TWO_SHOP_TABLES
    ).inputs()
    sender = Sender(
        inputs,
        marketplace(tmp_path, expired=[401], refused=[401] * 3),
        f"{tmp_path}/sender",
    )
    assert rows(
        sender.poll(get_accepted_processes(inputs.requests), 1),
        "process_status_id",
        "http_status",
        "not_sent",
    ) == [
        ("..", None, "unusable_id"),
        ("../a b?", 200, None),
        ("expired", 200, None),
        ("refused", 401, None),
        ("stranger", None, "no_credentials"),
        ("tokenless", None, "no_token"),
    ]
    assert rows(sender.log(STATUS_CALL).filter("retried"), "process_status_id") == [
        ("expired",),
        ("refused",),
    ]
    assert {call["subject"] for call in read_recorded_calls(tmp_path)} == {
        "..%2Fa%20b%3F",
        "expired",
    }


def test_connection_backs_off_on_http_429_and_recovers_on_success(tmp_path):
    fake_api = marketplace(tmp_path, p=[429] * 3)
    call_times = []
    connection = ShopConnection(fake_api, "demo", ("d", "secret"), connect_seconds=1)
    for _ in range(6):
        connection.wait(0)
        call_times.append(fake_api.clock())
        connection.call("GET", "/p", None)
    assert [later - earlier for earlier, later in pairwise(call_times)] == [
        1,
        2,
        4,
        2,
        1,
    ]


def test_stream_sends_confirmations_and_writes_audit_report_with_custom_prefix(
    spark, tmp_path
):
    env = ImportTestEnvironment(
        spark,
        tmp_path,
        order_headers=[header("1")],
        order_lines=[line("1", "a")],
        **TWO_SHOP_TABLES,
    )
    env.land("a.csv", build_export_text("01;1;1234AB"))
    confirm_arrivals(
        env.inputs,
        env.folder,
        env.workspace,
        marketplace(tmp_path),
        lambda: NOON,
        "shipped_",
    )
    reports = read_reports(tmp_path / "workspace/reports")
    assert reports["shipped_Demo_Mon Feb  2 12-00-00 2026.csv"][1:] == [
        ["a", "SUCCESS", "1", "a", "01"]
    ]
    assert env.files("import") == []


def test_token_is_refreshed_at_max_age(tmp_path):
    fake_api = marketplace(tmp_path)
    connection = ShopConnection(fake_api, "demo", ("d", "secret"), connect_seconds=1)
    for delay in (0, 219, 1):
        fake_api.sleep(delay)
        connection.call("GET", "/p", None)
    first, second, third = (
        call["Authorization"] for call in read_recorded_calls(tmp_path)
    )
    assert first == second != third


def test_resume_sends_requests_left_unsent_by_previous_run(spark, tmp_path):
    env = ImportTestEnvironment(
        spark,
        tmp_path,
        order_headers=[header("1")],
        order_lines=[line("1", "a"), line("1", "b")],
        **TWO_SHOP_TABLES,
    )
    env.land("a.csv", build_export_text("01;1;1234AB"))
    columns = ("order_orderitemid", "status", "parcel_number")
    log_dir = f"{tmp_path}/workspace/sender"

    flaky_sender = Sender(
        env.inputs(), marketplace(tmp_path, b=requests.ConnectTimeout), log_dir
    )
    assert rows(env.run(1).confirm_and_audit(flaky_sender, NOON), *columns) == [
        ("a", "SUCCESS", "01")
    ]
    healthy_sender = Sender(env.inputs(), marketplace(tmp_path), log_dir)
    assert rows(env.run(2).resume_and_audit(healthy_sender, NOON), *columns) == [
        ("b", "SUCCESS", "01")
    ]
    assert not any(
        b"secret" in (tmp_path / "workspace" / name).read_bytes()
        for name in env.files("workspace")
    )


def test_small_journal_files_are_coalesced_into_fewer_read_tasks(spark, tmp_path):
    journal_dir = tmp_path / "sender/submit_responses/run_id=1"
    actual = []
    journal_dir.mkdir(parents=True)
    for number in range(2000):
        (journal_dir / f"{number}.json").write_text(
            json.dumps({"request_id": number, "retried": False})
        )
    sender = Sender(
        ImportTestEnvironment(spark, tmp_path).inputs(),
        marketplace(tmp_path),
        f"{tmp_path}/sender",
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        tasks = collect_task_metrics(
            spark,
            lambda: actual.extend(
                rows(sender.log(SUBMIT_CALL), "request_id", "retried")
            ),
        )
    assert actual == [(number, False) for number in range(2000)]
    assert len(tasks) < 400


def test_requests_are_shuffled_once_for_planning_and_once_for_sending(spark, tmp_path):
    queued_df = spark.range(3000).selectExpr(
        "'other' AS shop_key",
        "string(id) AS order_orderitemid",
        "id AS order_number",
        "CAST(NULL AS timestamp_ntz) AS datetimeorderplaced",
        "'PUT' AS method",
        "'/shipment' AS path",
        "'{}' AS body",
    )
    sender = Sender(
        ImportTestEnvironment(spark, tmp_path, **TWO_SHOP_TABLES).inputs(),
        marketplace(tmp_path),
        f"{tmp_path}/sender",
        1000,
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    with overridden(spark, conf):
        assert (
            count_shuffled_rows(spark, lambda: sender.deliver(queued_df, 1))
            < 2 * 3000 + 500
        )
    assert rows(sender.log(SUBMIT_CALL), "order_orderitemid") == sorted(
        (str(number),) for number in range(3000)
    )
