"""Streaming jobs over the sender's request and status logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    window,
)

from shipmatch.functions.times import MILLISECOND, MINUTE, to_micros, whole
from shipmatch.operators.calls import (
    LOOKUP_SORT_COLUMNS,
    PENDING,
    PROCESS_KEY,
    is_final_status,
    parse_lookups,
    parsed_requests,
)
from shipmatch.operators.joins import build_key_filter, union_by_name
from shipmatch.operators.matching import ITEM_ID
from shipmatch.operators.sequences import as_of_join
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.streaming.batches import catch_up, deduplicate_stream

RESPONSE_WINDOW = 10 * MINUTE
WINDOW, SLIDE = "15 minutes", "5 minutes"
MIN_REQUESTS_TO_ALERT = 5


class FirstResponses:
    """Joins each accepted request to its first successful lookup within ten minutes.

    A request is written immediately, with a null response if unmatched, and upserted when an earlier response arrives.
    A stream-stream outer join would emit unmatched requests only after the watermark and would drop late lookups.
    """

    ENTRIES = """
        shop_key string, process_status_id string, moment bigint, request_id bigint, order_orderitemid string,
        lookup_id bigint, status string"""
    ANSWERS = """
        request_id bigint, shop_key string, order_orderitemid string, process_status_id string, lookup_id bigint,
        status string, wait_ms bigint"""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.entries = RunTable(spark, f"{path}/entries", self.ENTRIES)
        self.answers = KeyedTable(
            spark, f"{path}/answers", self.ANSWERS, ["request_id"]
        )

    def run(self, request_log: DataFrame, status_log: DataFrame) -> None:
        requests = parsed_requests(request_log).filter("accepted")
        lookups = parse_lookups(status_log).filter("successful")
        entries = union_by_name(
            requests.select(
                *PROCESS_KEY,
                to_micros("sent_at").alias("moment"),
                "request_id",
                ITEM_ID,
            ),
            lookups.select(
                *PROCESS_KEY,
                to_micros("asked_at").alias("moment"),
                "lookup_id",
                "status",
            ),
        )
        catch_up(entries, self.path, self._store)

    def read(self) -> DataFrame:
        return self.answers.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch and recompute responses for requests of its processes within the affected time range."""
        self.entries.write(batch, batch_id)
        new_entries = self.entries.read([batch_id])
        event_time = col("moment")
        min_time, max_time = new_entries.agg(
            F.min(event_time), F.max(event_time)
        ).first()
        if min_time is None:
            return
        entries_in_range = self.entries.read().filter(
            event_time.between(min_time - RESPONSE_WINDOW, max_time + RESPONSE_WINDOW)
        )
        affected_entries = build_key_filter(new_entries, PROCESS_KEY)(entries_in_range)
        negated_time = (-event_time).alias("moment")
        requests = affected_entries.filter(
            col("request_id").isNotNull() & (event_time <= max_time)
        )
        lookups = affected_entries.dropna(subset="lookup_id").withColumn(
            "preference", bitwise_not("lookup_id")
        )
        joined = as_of_join(
            requests.select(
                *PROCESS_KEY, negated_time, "request_id", ITEM_ID
            ).distinct(),
            lookups.select(
                *PROCESS_KEY, negated_time, "preference", "lookup_id", "status"
            ),
            PROCESS_KEY,
        )
        wait_micros = event_time - col("event.moment")
        event = col("event")
        response_columns = {
            "lookup_id": event.lookup_id,
            "status": event.status,
            "wait_ms": whole(wait_micros, MILLISECOND),
        }
        in_window_columns = {
            name: when(wait_micros <= RESPONSE_WINDOW, value)
            for name, value in response_columns.items()
        }
        self.answers.upsert(joined.withColumns(in_window_columns), batch_id)


class ProcessStates:
    """Tracks each confirmation process's state. The earliest final status is kept, even if a PENDING follows it."""

    SCHEMA = """
        shop_key string, process_status_id string, lookup_count bigint, first_asked_at timestamp_ntz, state string,
        resolved_at timestamp_ntz, error_message string"""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(spark, f"{path}/states", self.SCHEMA, PROCESS_KEY)

    def run(self, status_log: DataFrame) -> None:
        status_columns = [*LOOKUP_SORT_COLUMNS, "status", "error_message"]
        lookups = (
            parse_lookups(status_log)
            .filter("successful")
            .select(*PROCESS_KEY, *status_columns)
        )
        first_final_lookup = F.min(when(is_final_status(), struct(*status_columns)))
        states = (
            deduplicate_stream(lookups, "lookup_id")
            .groupBy(*PROCESS_KEY)
            .agg(
                count("*").alias("lookup_count"),
                F.min("asked_at").alias("first_asked_at"),
                coalesce(first_final_lookup["status"], lit(PENDING)).alias("state"),
                first_final_lookup["asked_at"].alias("resolved_at"),
                first_final_lookup["error_message"].alias("error_message"),
            )
        )
        catch_up(states, self.path, self.table.upsert, "update")

    def read(self) -> DataFrame:
        return self.table.read()


class CallHealth:
    """Counts failed requests per shop in sliding windows and alerts when at least half of five or more requests fail."""

    SCHEMA = """
        shop_key string, window_start timestamp_ntz, window_end timestamp_ntz, request_count bigint,
        failed_count bigint, no_response_count bigint, max_elapsed_ms int, alert boolean"""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(
            spark, f"{path}/windows", self.SCHEMA, ["shop_key", "window_start"]
        )

    def run(self, request_log: DataFrame) -> None:
        required_columns = [
            "request_id",
            "shop_key",
            "sent_at",
            "accepted",
            "http_status",
            "elapsed_ms",
        ]
        requests = deduplicate_stream(
            parsed_requests(request_log).select(*required_columns), "request_id"
        )
        window_metrics = requests.groupBy(
            "shop_key", window("sent_at", WINDOW, SLIDE)
        ).agg(
            count("*").alias("request_count"),
            count_if(~col("accepted")).alias("failed_count"),
            count_if(col("http_status").isNull()).alias("no_response_count"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        request_count = col("request_count")
        should_alert = (request_count >= MIN_REQUESTS_TO_ALERT) & (
            2 * col("failed_count") >= request_count
        )
        columns = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "alert": should_alert,
        }
        catch_up(
            window_metrics.withColumns(columns), self.path, self.table.upsert, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()
