"""Send the outbox and poll for statuses from parallel Spark tasks.

A run's calls are first persisted as a plan that partitions each shop's calls into lanes. A lane is one task
with one connection that makes its calls sequentially. Responses are journalled in small files, and a retried task
or restarted job skips calls that are already in the journal. Calls are only duplicated if a task dies abruptly,
and then at most those made since its last journal file.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shipmatch.functions.payloads import (
    STATUS_METHOD,
    encode_path_segment,
    build_status_path,
)
from shipmatch.functions.times import SECOND, to_micros
from shipmatch.operators.calls import parsed_requests
from shipmatch.operators.joins import anti_join, lookup
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID
from shipmatch.operators.orders import PLACED_AT
from shipmatch.operators.sequences import numbered
from shipmatch.operators.shops import get_credentials
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.sources.call_logs import ORIGIN_COLUMNS, load_log
from shipmatch.sources.folders import Folder
from shipmatch.sources.marketplace import (
    IDS_PER_CALL,
    CallKind,
    Marketplace,
    work_off_lane,
)
from shipmatch.sources.store import RUN_PARTITION_PREFIX, RunTable

# Marketplace API limits: connect timeouts, the delay before polling, and polling connections per shop.
SUBMIT_CALL = CallKind(
    "submit_responses", "request_id", ITEM_ID, "sent_at", connect_seconds=5
)
STATUS_CALL = CallKind(
    "status_responses", "lookup_id", "process_status_id", "asked_at", connect_seconds=30
)
STATUS_POLL_DELAY_SECONDS = 30
CONNECTIONS_PER_SHOP = 6
REQUESTS_PER_LANE = 5_000
# Broadcast the lanes table up to this many rows. A shuffle join with the calls only pays off above that.
MAX_BROADCAST_LANES = 100_000
# Columns that the journal adds to the log schema: why a call was not sent, and whether it was retried.
JOURNAL_COLUMNS = ("not_sent string", "retried boolean")

CALL_PLAN_SCHEMA = """
    call_id bigint, shop_key string, lane bigint, subject string, method string, path string, body string,
    not_before double"""


def _accepted(calls: DataFrame) -> DataFrame:
    return parsed_requests(calls).filter("accepted")


class RecordedAnswers:
    """A drop-in replacement for ``Sender`` when an external system makes the calls and lands both logs."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs

    def log(self, kind: CallKind) -> DataFrame:
        return self.inputs.table(kind.log)

    def deliver(self, requests: DataFrame, run_id: int) -> DataFrame:
        return self.log(SUBMIT_CALL)

    def poll(self, lookups: DataFrame, run_id: int) -> DataFrame:
        return self.log(STATUS_CALL)


class Sender:
    """Calls the marketplace API, storing call plans and logs under ``path``. Log timestamps are in UTC.

    Every requested call is logged. A call that cannot be made, e.g. because the shop is not enabled, has a null
    HTTP status and the reason in ``not_sent``.
    """

    def __init__(
        self,
        inputs: Inputs,
        marketplace: Marketplace,
        path: str,
        requests_per_lane: int = REQUESTS_PER_LANE,
        polling_connections: int = CONNECTIONS_PER_SHOP,
    ):
        self.spark = inputs.spark
        self.marketplace = marketplace
        self.path = path
        self.requests_per_lane = requests_per_lane
        self.polling_connections = polling_connections
        self._credentials = get_credentials(
            inputs.table("shop_list"), inputs.table("shops")
        )
        self._accepted = RunTable(
            self.spark, f"{path}/accepted_items", f"shop_key string, {ITEM_ID} string"
        )
        if self.spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "Turn spark.speculation off: a speculative task would send its confirmations twice."
            )

    def log(self, kind: CallKind) -> DataFrame:
        """Return all logged calls of this kind, with the corresponding input table's schema and ``JOURNAL_COLUMNS``."""
        return self._calls_below(kind, f"{self.path}/{kind.log}")

    def deliver(self, requests: DataFrame, run_id: int) -> DataFrame:
        """Send persisted outbox rows for items not yet accepted, newest order first. Return each one's last attempt.

        Each shop gets one lane per ``requests_per_lane`` requests. All items of an order share a lane, because the
        marketplace cannot handle concurrent requests for the same order.
        """
        for interrupted_run_id in set(self._plans(SUBMIT_CALL).run_ids()).difference(
            self._accepted.run_ids(), [run_id]
        ):
            requests = anti_join(
                requests,
                _accepted(self._calls_of(SUBMIT_CALL, interrupted_run_id)),
                ITEM_KEY,
            )
        pending = self._accepted.not_in_other_runs(requests, ITEM_KEY, run_id)
        lane_counts = pending.groupBy("shop_key").agg(
            ceil(count("*") / self.requests_per_lane).alias("lanes")
        )
        lane = pmod(xxhash64("order_number"), "lanes")
        call_cols = {"subject": col(ITEM_ID), "not_before": lit(0.0), "lane": lane}
        calls = lookup(pending, broadcast(lane_counts), ["shop_key"]).withColumns(
            call_cols
        )
        responses = self._call(
            SUBMIT_CALL,
            calls,
            [desc_nulls_last(PLACED_AT), "order_number", ITEM_ID],
            run_id,
        )
        # Write a completed run's accepted items to Parquet so that later runs never have to parse its journal.
        if not self._accepted.has(run_id):
            self._accepted.write(_accepted(responses), run_id)
        return responses.filter("NOT retried")

    def poll(self, lookups: DataFrame, run_id: int) -> DataFrame:
        """Poll each listed process once, at least 30 seconds after submission. Return each one's last attempt."""
        call_cols = {
            "subject": col("process_status_id"),
            "method": lit(STATUS_METHOD),
            "path": build_status_path(encode_path_segment(col("process_status_id"))),
            "body": lit(None).cast("string"),
            "not_before": to_micros("sent_at") / SECOND + STATUS_POLL_DELAY_SECONDS,
            "lane": pmod(xxhash64("process_status_id"), self.polling_connections),
        }
        return self._call(
            STATUS_CALL,
            lookups.withColumns(call_cols),
            ["not_before", "subject"],
            run_id,
        ).filter("NOT retried")

    def _plans(self, kind: CallKind) -> RunTable:
        return RunTable(self.spark, f"{self.path}/planned_{kind.log}", CALL_PLAN_SCHEMA)

    def _journal(self, kind: CallKind, run_id: int) -> Folder:
        return Folder(
            self.spark, f"{self.path}/{kind.log}/{RUN_PARTITION_PREFIX}{run_id}"
        )

    def _calls_of(self, kind: CallKind, run_id: int) -> DataFrame:
        return self._calls_below(kind, self._journal(kind, run_id).path)

    def _calls_below(self, kind: CallKind, path: str) -> DataFrame:
        return load_log(self.spark, path, kind.log, *JOURNAL_COLUMNS).drop(
            *ORIGIN_COLUMNS
        )

    def _call(
        self,
        kind: CallKind,
        calls: DataFrame,
        sort_cols: Sequence[Column | str],
        run_id: int,
    ) -> DataFrame:
        """Write the run's call plan if it is missing, make the calls not yet in its journal, and return the journal."""
        plans = self._plans(kind)
        lane_key = ["shop_key", "lane"]
        if not plans.has(run_id):
            last_id = plans.read().agg(F.max("call_id")).first()[0] or 0
            call_id = last_id + IDS_PER_CALL * (monotonically_increasing_id() + 1)
            plans.write(
                calls.repartition(*lane_key)
                .sortWithinPartitions(*sort_cols)
                .withColumn("call_id", call_id),
                run_id,
            )

        # The work is latency-bound, so every lane gets its own task regardless of size. The largest lanes start first.
        planned_calls = plans.read([run_id])
        lane_sizes = planned_calls.groupBy("run_id", *lane_key).count()
        lanes = materialize(
            numbered(lane_sizes, ["run_id"], [desc("count"), *lane_key], "task").drop(
                "count"
            )
        )
        num_lanes = lanes.count()
        lanes = lookup(lanes, self._credentials, ["shop_key"])
        assigned_calls = lookup(
            planned_calls,
            broadcast(lanes) if num_lanes <= MAX_BROADCAST_LANES else lanes,
            ["run_id", *lane_key],
        )
        partitioned_calls = assigned_calls.repartitionById(
            num_lanes or 1, (col("task") - 1).cast("int")
        ).sortWithinPartitions("call_id")
        make_calls = partial(
            work_off_lane, self.marketplace, kind, self._journal(kind, run_id).uri
        )
        partitioned_calls.mapInArrow(make_calls, "lane bigint").count()
        return self._calls_of(kind, run_id)
