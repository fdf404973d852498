"""Helpers for building small input tables and comparing results."""

import csv
import io
import json
import os
import tempfile
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shipmatch.plans.confirmation.run import ConfirmationRun
from shipmatch.plans.confirmation.workspace import Workspace
from shipmatch.plans.inputs import Inputs
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2026, 2, 2, 12)
# These are dummy credentials for testing.
SINGLE_SHOP_TABLES = {
    "shop_list": [("demo",)],
    "shops": [("demo", "made-up-id,made-up-secret,Demo,D")],
}


def at(**offset):
    return NOON + timedelta(**offset)


def header(orderid, placed=NOON, winkel="Demo", active=True):
    return (orderid, active, winkel, placed)


def line(
    orderid,
    item_id,
    postcode="1234AB",
    first_name="Ann",
    surname="Smit",
    offer="X1-y-1",
    ean="01",
):
    return (orderid, item_id, "01", first_name, surname, postcode, offer, ean)


def parcel(
    parcel_number,
    reference,
    postcode="1234AB",
    name="Ann Smit",
    file="a.csv",
    landed=NOON + timedelta(hours=1),
):
    """Build a parcel record; ``write_tables`` fills in its row number."""
    return (parcel_number, reference, postcode, name, file, None, landed)


def request(
    request_id, item_id, process_id=None, sent=NOON, shop="demo", run_id=1, elapsed=100
):
    response = (
        (202, f'{{"processStatusId":"{process_id}"}}')
        if process_id
        else (400, '{"title":"refused"}')
    )
    return (request_id, run_id, shop, item_id, sent, elapsed, *response)


def status(
    lookup_id,
    process_id,
    item_id,
    state="SUCCESS",
    asked=NOON + timedelta(seconds=30),
    shop="demo",
    run_id=1,
):
    return (
        lookup_id,
        run_id,
        shop,
        process_id,
        asked,
        50,
        200,
        f'{{"entityId":"{item_id}","status":"{state}"}}',
    )


def write_table(path, name, rows):
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if name == "parcels":
        records = [
            record | {"source_row": record["source_row"] or n}
            for n, record in enumerate(records, 1)
        ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``. Omitted tables are empty, except the shop tables, which default to one enabled shop."""
    for name in SCHEMAS:
        write_table(
            Path(data_dir) / f"{name}.parquet",
            name,
            (SINGLE_SHOP_TABLES | tables).get(name, []),
        )
    return str(data_dir)


def rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def _to_row_multiset(table):
    def round_if_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(round_if_float, row.values())) for row in table.to_pylist()
    )


def assert_equals_sql(df, data_dir, query):
    """Assert that column names, types and rows (including duplicates) match the query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = _to_row_multiset(actual) - _to_row_multiset(expected)
    missing = _to_row_multiset(expected) - _to_row_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"
    return actual.num_rows


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_task_metrics(spark, action):
    """Run an action and return its per-task metrics, captured in a dedicated event log."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "measured").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records written."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, action)
    )


def read_reports(reports_dir):
    """Return the header and sorted records of each report under ``reports_dir``, keyed by report name."""
    reports = {}
    for report_path in reports_dir.glob("run_id=*/*/*.csv"):
        parts = [
            list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
            for part in report_path.iterdir()
        ]
        assert all(part[0] == parts[0][0] for part in parts)
        reports[report_path.name] = [
            parts[0][0],
            *sorted(record for part in parts for record in part[1:]),
        ]
    return reports


def build_export_text(*records):
    return "\n".join(["parcel_number;parcel_reference1;recipient_zip", *records])


class ImportTestEnvironment:
    """Test environment with an import folder, a workspace and input tables under one root directory."""

    def __init__(self, spark, root, **tables):
        self.spark, self.root = spark, root
        self.data = write_tables(root / "data", **tables)
        (root / "import").mkdir()
        self.folder = ImportFolder(spark, str(root / "import"))
        self.workspace = Workspace(spark, str(root / "workspace"))

    def inputs(self):
        return Inputs(self.spark, self.data)

    def run(self, run_id, **options):
        return ConfirmationRun(
            self.inputs(), self.folder, self.workspace, run_id, **options
        )

    def land(self, name, content, landed=NOON):
        path = self.root / "import" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (landed.replace(tzinfo=UTC).timestamp(),) * 2)

    def files(self, subdir):
        base_dir = self.root / subdir
        return sorted(
            str(path.relative_to(base_dir))
            for path in base_dir.rglob("*")
            if path.is_file()
        )

    def outbox(self):
        return rows(
            self.workspace.outbox.requests.read(),
            "order_orderitemid",
            "parcel_number",
            "run_id",
        )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stopped


def remove_last_checkpoint_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a batch is written, so the stream replays that batch."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
