"""Parse the sender's two logs: confirmation requests and status lookups.

Logs may contain duplicate entries. Parsing does not deduplicate, since minimums and existence checks are
unaffected. Code that counts entries first selects the columns it needs and applies ``distinct``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shipmatch.functions import bodies
from shipmatch.functions.payloads import build_status_path
from shipmatch.operators.matching import ITEM_ID
from shipmatch.operators.selection import first_per_key, with_column_no_pushdown

# JSON keys and status values in marketplace responses.
PROCESS_ID_KEY = "processStatusId"
STATUS_KEYS = {
    "entity_id": "entityId",
    "status": "status",
    "error_message": "errorMessage",
}
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
PENDING = "PENDING"

PROCESS_KEY = ("shop_key", "process_status_id")
REQUEST_SORT_COLUMNS = ("sent_at", "request_id")
LOOKUP_SORT_COLUMNS = ("asked_at", "lookup_id")
# Column renames that map each log to the common schema used when the two are unioned.
CALL_COLUMN_MAPPINGS = {
    "submit": {"request_id": "call_id", "sent_at": "called_at", ITEM_ID: "subject"},
    "status": {
        "lookup_id": "call_id",
        "asked_at": "called_at",
        "process_status_id": "subject",
    },
}
FAILED_CALLS_SCHEMA = """
    call_kind string, call_id bigint, shop_key string, subject string, called_at timestamp_ntz,
    http_status int, reason string, body string"""


def is_http_success() -> Column:
    """Return whether a call received a 2xx response, or null if the connection failed."""
    return col("http_status").between(200, 299)


def is_final_status() -> Column:
    """Return whether a parsed lookup reports a terminal status (success or failure)."""
    return col("status").isin(SUCCESS, FAILURE)


def parsed_requests(log_df: DataFrame) -> DataFrame:
    """Add ``is_object``, ``process_status_id`` and ``accepted``, based on the body alone and ignoring the HTTP status."""
    response = col("_answer")
    columns = {
        "is_object": response.isNotNull(),
        "process_status_id": response.text,
        "accepted": response.text.isNotNull(),
    }
    parsed_df = with_column_no_pushdown(
        log_df, "_answer", bodies.extract_identifier(col("body"), PROCESS_ID_KEY)
    )
    return parsed_df.withColumns(columns).drop("_answer")


def parse_lookups(log_df: DataFrame) -> DataFrame:
    """Add ``successful`` (a 2xx response with a JSON object body) and, for those rows, the ``STATUS_KEYS`` columns."""
    response = col("_answer")
    fields = when(
        is_http_success(), bodies.parse_json_fields(col("body"), *STATUS_KEYS.values())
    )
    columns = {"successful": response.isNotNull()} | {
        name: response[key] for name, key in STATUS_KEYS.items()
    }
    return (
        with_column_no_pushdown(log_df, "_answer", fields)
        .withColumns(columns)
        .drop("_answer")
    )


def get_successful_lookups(
    log_df: DataFrame, members: Column, *columns: str
) -> DataFrame:
    """Return deduplicated successful lookups with their ID, shop, ``columns`` and ``members``.

    ``members`` must evaluate to null for any body that is not a successful response.
    """
    deduplicated_df = (
        log_df.filter(is_http_success())
        .select("lookup_id", "shop_key", *columns, "body")
        .dropDuplicates(["lookup_id"])
    )
    return (
        with_column_no_pushdown(deduplicated_df, "members", members)
        .filter(col("members").isNotNull())
        .drop("body")
    )


def get_accepted_processes(requests_df: DataFrame) -> DataFrame:
    """Return the earliest accepted request for each process, with the ``path`` used to poll its status."""
    earliest_df = first_per_key(
        requests_df.filter("accepted"), PROCESS_KEY, REQUEST_SORT_COLUMNS
    )
    return earliest_df.withColumn("path", build_status_path("process_status_id"))


def get_final_statuses(lookups_df: DataFrame) -> DataFrame:
    """Return the earliest lookup with a final status for each process, which determines its outcome."""
    return first_per_key(
        lookups_df.filter(is_final_status()).select(
            *PROCESS_KEY, *LOOKUP_SORT_COLUMNS, "status"
        ),
        PROCESS_KEY,
        LOOKUP_SORT_COLUMNS,
    )


def union_call_logs(
    requests_df: DataFrame, lookups_df: DataFrame, *columns: str
) -> DataFrame:
    """Union and deduplicate both logs, returning ``call_kind``, ``call_id`` and ``columns``.

    ``columns`` may include any column common to both logs, plus ``called_at`` and ``subject`` (the item or process ID).
    """
    submits_df = requests_df.withColumnsRenamed(CALL_COLUMN_MAPPINGS["submit"])
    statuses_df = lookups_df.withColumnsRenamed(CALL_COLUMN_MAPPINGS["status"])
    submits_df = submits_df.select(
        lit("submit").alias("call_kind"), "call_id", *columns
    )
    return submits_df.unionByName(
        statuses_df.select(lit("status").alias("call_kind"), "call_id", *columns)
    ).distinct()


def failure_reason(is_object: Column) -> Column:
    """Return the reason code for a failed call."""
    return (
        when(col("http_status").isNull(), "no_response")
        .when(~is_http_success(), "http_error")
        .when(~is_object, "bad_json")
        .otherwise("missing_id")
    )


def refused_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that were not accepted, with the failure ``reason``."""
    return requests_df.filter(~col("accepted")).withColumn(
        "reason", failure_reason(col("is_object"))
    )


def failed_calls(requests_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return refused requests and unsuccessful lookups, with the failure reason and raw body."""
    refused_df = refused_requests(requests_df)
    failed_lookups_df = lookups_df.filter(~col("successful")).withColumn(
        "reason", failure_reason(lit(False))
    )
    return union_call_logs(
        refused_df,
        failed_lookups_df,
        "shop_key",
        "subject",
        "called_at",
        "http_status",
        "reason",
        "body",
    )
