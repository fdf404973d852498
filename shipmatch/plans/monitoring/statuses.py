"""Reports on status response bodies, whose JSON keys are not known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, desc, inline, lit

from shipmatch.functions.bodies import (
    json_type,
    add_string_markers,
    parse_json_entries,
    strip_string_marker,
)
from shipmatch.functions.text import message_template
from shipmatch.operators.calls import (
    LOOKUP_SORT_COLUMNS,
    FAILURE,
    PROCESS_KEY,
    get_successful_lookups,
)
from shipmatch.operators.joins import lookup
from shipmatch.operators.members import pivot_members
from shipmatch.operators.selection import first_per_key, top_n_per_key
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, stored_copy
from shipmatch.sources.tables import read_table


def status_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per successful lookup and top-level key, with values as strings and nested values as JSON."""
    responses = get_successful_lookups(
        read_table(spark, data_dir, "status_responses"), parse_json_entries(col("body"))
    )
    fields = responses.select(
        "lookup_id", "shop_key", inline("members").alias("field_name", "field_value")
    )
    return fields.select("lookup_id", "field_name", "shop_key", "field_value")


def status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per successful lookup, with a string column for every top-level key found in any response."""
    status_log = read_table(spark, data_dir, "status_responses")
    return pivot_members(
        stored_copy(
            get_successful_lookups(status_log, parse_json_entries(col("body"))),
            "answers",
        )
    )


def status_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the keys and value types in each shop's responses, and when they were seen.

    These keys become the columns of the status report.
    """
    status_log = read_table(spark, data_dir, "status_responses")
    responses = get_successful_lookups(
        status_log, parse_json_entries(add_string_markers(col("body"))), "asked_at"
    )
    # Append a null entry to each response so that the same pass also counts the responses.
    entries = responses.select(
        "shop_key", "asked_at", inline(array_append("members", lit(None)))
    )
    counts = materialize(
        entries.withColumns(
            {
                "field_name": strip_string_marker(entries.key),
                "json_type": json_type(entries.value),
            }
        )
        .groupBy("shop_key", "field_name", "json_type")
        .agg(
            count("*").alias("lookup_count"),
            F.min("asked_at").alias("first_seen_at"),
            F.max("asked_at").alias("last_seen_at"),
        )
    )
    totals = counts.filter(col("field_name").isNull()).select(
        "shop_key", col("lookup_count").alias("total")
    )
    key_counts = lookup(counts.dropna(subset="field_name"), totals, ["shop_key"])
    return key_counts.withColumn("share", col("lookup_count") / col("total")).drop(
        "total"
    )


def failure_message_ranking(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank each shop's most frequent error messages for failed confirmations, ignoring the numbers in them."""
    failures = Inputs(spark, data_dir).lookups.filter(col("status") == FAILURE)
    templates = (
        first_per_key(failures, PROCESS_KEY, LOOKUP_SORT_COLUMNS)
        .groupBy("shop_key", message_template("error_message").alias("template"))
        .agg(count("*").alias("process_count"))
    )
    totals = templates.groupBy("shop_key").agg(F.sum("process_count").alias("total"))
    ranked = top_n_per_key(
        templates,
        ["shop_key"],
        [desc("process_count"), "template"],
        top,
        "message_rank",
    )
    share = (col("process_count") / col("total")).alias("share")
    return lookup(ranked, totals, ["shop_key"]).select(
        *templates.columns, share, "message_rank"
    )
