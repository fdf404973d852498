"""Audit reports that join status responses back to their orders and parcels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_entries, when

from shipmatch.functions.bodies import parse_json_entries
from shipmatch.functions.payloads import REPORT_PREFIX, report_name
from shipmatch.operators.calls import (
    PROCESS_KEY,
    STATUS_KEYS,
    get_successful_lookups,
    failure_reason,
    parse_lookups,
    parsed_requests,
)
from shipmatch.operators.joins import lookup
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID
from shipmatch.plans.inputs import DEFAULT_RUN_TIME, Inputs
from shipmatch.scratch import new_scratch_path, stored_copy
from shipmatch.sources.folders import Folder
from shipmatch.sources.reports import write_reports


def build_audit_rows(
    status_log: DataFrame,
    matches: DataFrame,
    shops: DataFrame,
    run_time: datetime,
    prefix: str = REPORT_PREFIX,
) -> DataFrame:
    """Return each successful lookup with its ``members``, its report name and the shop's match for its entity.

    Responses for unknown entities are kept, with null order columns. Report names use the shop pattern,
    falling back to the shop key if the shop is not enabled.
    """
    responses = get_successful_lookups(
        status_log, parse_json_entries(col("body")), "process_status_id"
    )
    body_fields = map_from_entries("members")
    responses = responses.withColumns(
        {name: body_fields[key] for name, key in STATUS_KEYS.items()}
    )
    entity_matches = matches.select(
        *ITEM_KEY, col(ITEM_ID).alias("entity_id"), "order_number", "parcel_number"
    )
    return _with_report_name(
        lookup(responses, entity_matches, ["shop_key", "entity_id"]),
        shops,
        run_time,
        prefix,
    )


def _with_report_name(
    df: DataFrame, shops: DataFrame, run_time: datetime, prefix: str
) -> DataFrame:
    joined_df = lookup(df, shops.select("shop_key", "shop_pattern"), ["shop_key"])
    name = report_name(coalesce("shop_pattern", "shop_key"), run_time, prefix)
    return joined_df.withColumn("report_name", name).drop("shop_pattern")


def get_queued_request_outcomes(
    queued: DataFrame,
    submit_log: DataFrame,
    status_log: DataFrame,
    shops: DataFrame,
    run_time: datetime,
    prefix: str,
) -> DataFrame:
    """Return each queued request's last submit outcome, lookup outcome and report name from the sender's journals.

    An outcome is ``accepted`` or ``answered`` on success; otherwise it is the reason the call failed or was not sent.
    """

    def build_outcome(
        success_col: str, success_label: str, is_object: Column
    ) -> Column:
        return when(col(success_col), success_label).otherwise(
            coalesce("not_sent", failure_reason(is_object))
        )

    submit_outcome = build_outcome("accepted", "accepted", col("is_object")).alias(
        "submit_outcome"
    )
    lookup_outcome = build_outcome("successful", "answered", lit(False)).alias(
        "lookup_outcome"
    )
    requests = parsed_requests(submit_log.filter("NOT retried")).select(
        *ITEM_KEY, submit_outcome, "process_status_id"
    )
    responses = parse_lookups(status_log.filter("NOT retried")).select(
        *PROCESS_KEY, lookup_outcome, "status", "entity_id"
    )
    items = queued.select(*ITEM_KEY, "order_number", "parcel_number", "source_file")
    outcomes = _with_report_name(
        lookup(lookup(items, requests, ITEM_KEY), responses, PROCESS_KEY),
        shops,
        run_time,
        prefix,
    )
    return outcomes.withColumn(
        "report_name", when(col("lookup_outcome") == "answered", col("report_name"))
    )


def audit_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: int = 1,
    run_time: datetime = DEFAULT_RUN_TIME,
    prefix: str = REPORT_PREFIX,
) -> DataFrame:
    """Join all status responses back to orders and parcels, and write one CSV report per shop to ``output``."""
    inputs = Inputs(spark, data_dir)
    audit_df = build_audit_rows(
        inputs.table("status_responses"), inputs.matches, inputs.shops, run_time, prefix
    )
    report_df = stored_copy(audit_df, "audit")
    write_reports(
        report_df, Folder(spark, output or new_scratch_path(spark, "reports")), run_id
    )
    return report_df.select(
        "lookup_id",
        "shop_key",
        "report_name",
        *STATUS_KEYS,
        "order_number",
        ITEM_ID,
        "parcel_number"
    )
