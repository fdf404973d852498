"""Marketplace API metrics: call volume, latency, failures and outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    max_by,
    percentile_approx,
    session_window,
    struct,
    when,
)

from shipmatch.functions.times import MINUTE, from_micros, to_micros, whole
from shipmatch.operators.calls import (
    FAILED_CALLS_SCHEMA,
    FAILURE,
    PENDING,
    SUCCESS,
    union_call_logs,
    failed_calls,
)
from shipmatch.operators.joins import lookup, union_by_name
from shipmatch.operators.matching import ITEM_ID
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.session import use_small_tasks
from shipmatch.sources.store import RunTable
from shipmatch.sources.tables import read_table

TOO_MANY_REQUESTS = 429
MIN_OUTAGE_CALLS = 3
EPISODE_GAP = "10 minutes"
# The relative rank error of percentile_approx is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 2000


def _read_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    logs = (
        read_table(spark, data_dir, table)
        for table in ("submit_responses", "status_responses")
    )
    return union_call_logs(*logs, "shop_key", *columns)


def request_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return failed requests and lookups with their failure type, and write them to ``output`` with raw bodies."""
    inputs = Inputs(spark, data_dir)
    table = RunTable(
        spark, output or new_scratch_path(spark, "failed_calls"), FAILED_CALLS_SCHEMA
    )
    return table.add(failed_calls(inputs.requests, inputs.lookups)).drop("body")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, lookups and their results per sender run and shop, per run, and overall."""
    inputs = Inputs(spark, data_dir)
    rollup_cols = ["run_id", "shop_key"]
    requests = inputs.requests.select(
        *rollup_cols, "request_id", ITEM_ID, "accepted", col("sent_at").alias("at")
    )
    lookups = inputs.lookups.select(
        *rollup_cols, "lookup_id", "status", col("asked_at").alias("at")
    )
    # A dummy row with a null run_id affects no counts, but ensures a grand total row when the logs are empty.
    entries = union_by_name(
        requests.distinct(), lookups.distinct(), spark.range(1, numPartitions=1)
    )
    summary = entries.rollup(*rollup_cols).agg(
        count("request_id").alias("requests"),
        count_if("accepted").alias("accepted"),
        count_distinct(ITEM_ID).alias("distinct_items"),
        count("lookup_id").alias("lookups"),
        count_if(col("status") == SUCCESS).alias("succeeded"),
        count_if(col("status") == FAILURE).alias("failed"),
        count_if(col("status") == PENDING).alias("pending"),
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        lit(["shop", "run", "total"])[grouping("run_id") + grouping("shop_key")].alias(
            "grain"
        ),
    )
    is_run_or_total = col("run_id").isNotNull() | (col("grain") == "total")
    # The distinct count makes each request's item an aggregation key at all three rollup levels.
    num_keys = (
        3 * inputs.table("submit_responses").count()
        + inputs.table("status_responses").count()
    )
    with use_small_tasks(spark, num_keys):
        return materialize(
            summary.filter(is_run_or_total).select("grain", *summary.columns[:-1])
        )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace's outage periods, with counts of the calls and shops affected.

    An outage minute is one in which at least three calls, and at least half of all calls, got no response or a
    server error. Outage minutes at most ten minutes apart are sessionized into one episode.
    """
    is_down = col("http_status").isNull() | (col("http_status") >= 500)
    per_shop = materialize(
        _read_calls(spark, data_dir, "called_at", "http_status")
        .groupBy(whole(to_micros("called_at"), MINUTE).alias("minute"), "shop_key")
        .agg(count("*").alias("call_count"), count_if(is_down).alias("down_count"))
    )
    totals = [F.sum(name).alias(name) for name in ("call_count", "down_count")]
    is_outage = (col("down_count") >= MIN_OUTAGE_CALLS) & (
        2 * col("down_count") >= col("call_count")
    )
    outage_minutes = per_shop.groupBy("minute").agg(*totals).filter(is_outage)
    # There is at most one row per minute, so the size depends on the time range rather than the call volume.
    sessions = outage_minutes.groupBy(
        session_window(from_micros(col("minute") * MINUTE), EPISODE_GAP)
    )
    sessions = sessions.agg(
        F.min("minute").alias("first"), collect_list("minute").alias("minutes")
    )
    outage_counts = lookup(
        per_shop,
        sessions.select("first", explode("minutes").alias("minute")),
        ["minute"],
        "inner",
    )
    return outage_counts.groupBy(
        from_micros(col("first") * MINUTE).alias("started_at")
    ).agg(
        from_micros((F.max("minute") + 1) * MINUTE).alias("ended_at"),
        count_distinct("minute").alias("bad_minutes"),
        *totals,
        count_distinct(when(col("down_count") > 0, col("shop_key"))).alias("shops_hit"),
    )


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak load over a sliding 60-second window and the throttled calls per shop, day and call type.

    The load at a timestamp is the running call count of the current clock minute plus the previous minute's calls
    that have not yet expired. Each call is therefore duplicated one minute later as an expiry event, and a window
    partition never holds more than the distinct timestamps of one minute.
    """
    group_cols = ["shop_key", "call_kind"]
    calls = _read_calls(spark, data_dir, "called_at", "http_status").withColumn(
        "expires", explode(lit([0, 1]))
    )
    is_arrival = col("expires") == 0
    event_counts = calls.groupBy(
        *group_cols, (to_micros("called_at") + col("expires") * MINUTE).alias("moment")
    ).agg(
        count_if(is_arrival).alias("arrivals"),
        count_if(~is_arrival).alias("expiries"),
        count_if(is_arrival & (col("http_status") == TOO_MANY_REQUESTS)).alias(
            "throttled"
        ),
    )
    running_window = Window.partitionBy(*group_cols, "minute").orderBy("moment")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load = F.sum("expiries").over(full_window) + F.sum(
        col("arrivals") - col("expiries")
    ).over(running_window)
    loads = event_counts.withColumn("minute", whole(col("moment"), MINUTE)).withColumn(
        "load", load
    )

    timestamp = from_micros(col("moment"))
    by_day = loads.filter(col("arrivals") > 0).groupBy(
        *group_cols, timestamp.cast("date").alias("call_date")
    )
    return by_day.agg(
        F.sum("arrivals").alias("call_count"),
        F.sum("throttled").alias("throttled_count"),
        F.max("load").alias("peak_load"),
        max_by(timestamp, struct("load", -col("moment"))).alias("peak_at"),
    )


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per shop and call type using fixed-size, mergeable sketches."""
    percentiles = (50, 95, 99)
    timed_calls = _read_calls(spark, data_dir, "elapsed_ms").filter(
        col("elapsed_ms") >= 0
    )
    estimates = percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles], LATENCY_ACCURACY
    )
    return timed_calls.groupBy("shop_key", "call_kind").agg(
        count("*").alias("call_count"),
        F.max("elapsed_ms").alias("max_ms"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )
