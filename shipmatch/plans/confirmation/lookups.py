"""Lists of process statuses to poll: once after sending, and again until the status is final."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from shipmatch.operators.calls import (
    PROCESS_KEY,
    is_final_status,
    parsed_requests,
    get_accepted_processes,
    refused_requests,
)
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import RunTable
from shipmatch.sources.tables import SCHEMAS
from shipmatch.workers import run_concurrently

LOOKUP_LIST_SCHEMA = """
    shop_key string, process_status_id string, request_id bigint, order_orderitemid string, path string,
    sent_at timestamp_ntz"""
REPOLL_LIST_SCHEMA = """
    shop_key string, process_status_id string, order_orderitemid string, path string, lookups bigint,
    last_asked_at timestamp_ntz, reason string, sent_at timestamp_ntz"""
REJECTED_REQUESTS_SCHEMA = f"{SCHEMAS['submit_responses']}, reason string"


def write_lookup_list(request_log: DataFrame, output: str, run_id: int) -> DataFrame:
    """Write one lookup per accepted process, partitioned by run and shop, and return the list.

    Rejected requests have no process to poll, so they are written to a separate table with the reason.
    """
    spark = request_log.sparkSession
    rejection_body = when(~col("accepted"), col("body"))
    requests = materialize(
        parsed_requests(request_log).withColumn("body", rejection_body)
    )
    lookup_list = RunTable(
        spark, f"{output}/lookup_list", LOOKUP_LIST_SCHEMA, by_shop=True
    )
    rejected_table = RunTable(
        spark, f"{output}/refused_requests", REJECTED_REQUESTS_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: lookup_list.write(get_accepted_processes(requests), run_id),
        lambda: rejected_table.write(refused_requests(requests).distinct(), run_id),
    )
    return lookup_list.read_run(run_id)


def get_unresolved_processes(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the accepted processes for which no lookup has returned a final status, with the ``reason``."""
    deduplicated = lookups.select(
        *PROCESS_KEY,
        "lookup_id",
        "asked_at",
        "successful",
        is_final_status().alias("final"),
    ).distinct()
    lookup_stats = deduplicated.groupBy(*PROCESS_KEY).agg(
        count("*").alias("lookups"),
        F.max("asked_at").alias("last_asked_at"),
        bool_or("successful").alias("answered"),
        bool_or("final").alias("final"),
    )
    processes = (
        get_accepted_processes(requests)
        .join(lookup_stats, list(PROCESS_KEY), "left")
        .fillna({"lookups": 0, "final": False})
    )
    reason = (
        when(col("lookups") == 0, "never_asked")
        .when(col("answered"), "pending")
        .otherwise("lookup_failed")
    )
    return processes.filter(~col("final")).withColumn("reason", reason)


def pending_status_repoll(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accepted confirmations without a final status to ``output``, by shop, for repolling and return them."""
    inputs = Inputs(spark, data_dir)
    table = RunTable(
        spark,
        output or new_scratch_path(spark, "repeat_lookups"),
        REPOLL_LIST_SCHEMA,
        by_shop=True,
    )
    return table.add(get_unresolved_processes(inputs.requests, inputs.lookups)).drop(
        "sent_at"
    )
