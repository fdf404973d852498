"""The outbox of confirmation requests queued for the sender, one per shop and item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when

from shipmatch.functions.payloads import (
    CARRIER_CODE,
    SHIPMENT_METHOD,
    SHIPMENT_PATH,
    build_shipment_body,
)
from shipmatch.operators.calls import REQUEST_SORT_COLUMNS
from shipmatch.operators.joins import lookup, union_by_name
from shipmatch.operators.matching import (
    ITEM_KEY,
    ITEM_ID,
    MATCH_KEY,
    get_first_parcels,
    is_complete_match,
    best_match_value,
)
from shipmatch.operators.orders import (
    PLACED_AT,
    get_active_orders,
    changed_headers,
    join_order_lines,
    last_changes,
)
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import RunTable
from shipmatch.sources.tables import column_names
from shipmatch.workers import run_concurrently

MATCHES_SCHEMA = """
    shop_key string, order_orderitemid string, order_number bigint, parcel_number string,
    datetimeorderplaced timestamp_ntz, source_file string, source_row bigint"""
MATCH_COLUMNS = column_names(MATCHES_SCHEMA)
# resumed_after is null when an item is first queued, and holds the number of prior attempts when it is requeued.
REQUESTS_SCHEMA = (
    f"{MATCHES_SCHEMA}, method string, path string, body string, resumed_after bigint"
)


class Outbox:
    """Stores the queued ``requests``, partitioned by run and shop, and the ``withheld`` incomplete matches."""

    def __init__(
        self, spark: SparkSession, path: str, carrier_code: str = CARRIER_CODE
    ):
        self.requests = RunTable(spark, f"{path}/outbox", REQUESTS_SCHEMA, by_shop=True)
        self.withheld = RunTable(
            spark, f"{path}/withheld", f"{MATCHES_SCHEMA}, reason string"
        )
        self.carrier_code = carrier_code

    def queue(self, matches: DataFrame, run_id: int) -> None:
        """Queue the matches that no other run has queued, withholding those without an item id or tracking number.

        ``matches`` is read twice, so it should be materialized. The run's requests are committed last.
        """
        reason = when(col(ITEM_ID).isNull(), "no_item_id").otherwise("no_parcel_number")
        _, new_matches = run_concurrently(
            matches.sparkSession,
            lambda: self.withheld.write(
                matches.filter(~is_complete_match()).withColumn("reason", reason),
                run_id,
            ),
            lambda: self.requests.not_in_other_runs(
                matches.filter(is_complete_match()), ITEM_KEY, run_id
            ),
        )
        self._write(
            new_matches.withColumn("resumed_after", lit(None).cast("long")), run_id
        )

    def queue_again(self, unaccepted: DataFrame, run_id: int) -> None:
        """Requeue the rows from ``get_unaccepted_matches``, skipping any already requeued since their last attempt."""
        resumed = unaccepted.withColumnRenamed("attempts", "resumed_after")
        self._write(
            self.requests.not_in_other_runs(
                resumed, [*ITEM_KEY, "resumed_after"], run_id
            ),
            run_id,
        )

    def _write(self, matches: DataFrame, run_id: int) -> None:
        body = build_shipment_body(
            col(ITEM_ID), col("parcel_number"), self.carrier_code
        )
        request_cols = {
            "method": lit(SHIPMENT_METHOD),
            "path": lit(SHIPMENT_PATH),
            "body": body,
        }
        self.requests.write(matches.withColumns(request_cols), run_id)


def get_unaccepted_matches(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the complete matches that have no accepted request, with attempt statistics from the request log."""
    deduplicated = requests.select(
        *ITEM_KEY, *REQUEST_SORT_COLUMNS, "http_status", "accepted"
    ).distinct()
    attempt_stats = deduplicated.groupBy(*ITEM_KEY).agg(
        count("*").alias("attempts"),
        bool_or("accepted").alias("accepted"),
        F.max("sent_at").alias("last_sent_at"),
        max_by("http_status", struct(*REQUEST_SORT_COLUMNS)).alias("last_http_status"),
    )
    joined_df = (
        matches.filter(is_complete_match())
        .join(attempt_stats, list(ITEM_KEY), "left")
        .fillna({"attempts": 0, "accepted": False})
    )
    reason = when(col("attempts") == 0, "never_sent").otherwise("failed")
    return (
        joined_df.filter(~col("accepted")).drop("accepted").withColumn("reason", reason)
    )


def outbox_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Requeue only the requests that the marketplace has not accepted after an interrupted or partly failed send.

    The requests are written as a new run of the outbox in ``output``; earlier runs are left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    outbox = Outbox(spark, output or new_scratch_path(spark, "resumed"))
    matches = inputs.matches.select(*MATCH_COLUMNS)
    unaccepted = materialize(get_unaccepted_matches(matches, inputs.requests))
    outbox.queue_again(unaccepted, outbox.requests.next_run_id())
    return unaccepted.select(
        *ITEM_KEY,
        "order_number",
        "parcel_number",
        "attempts",
        "reason",
        "last_sent_at",
        "last_http_status",
    )


def outbox_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to add, withdraw or change after applying the change feed to the order headers.

    Each order row holds its state both before and after the changes, so lines and parcels are joined only once.
    """
    inputs = Inputs(spark, data_dir)
    headers = inputs.table("order_headers")
    versions = {
        "old": headers,
        "new": changed_headers(headers, last_changes(inputs.table("order_changes"))),
    }
    tagged_headers = union_by_name(
        *(df.withColumn("side", lit(side)) for side, df in versions.items())
    )
    orders = (
        get_active_orders(tagged_headers, inputs.patterns)
        .groupBy("shop_key", "orderid")
        .agg(
            *(bool_or(col("side") == side).alias(f"is_{side}") for side in versions),
            *(
                F.max(when(col("side") == side, col(PLACED_AT))).alias(f"{side}_placed")
                for side in versions
            ),
        )
    )
    items = join_order_lines(orders, inputs.lines.dropna(subset=ITEM_ID))
    candidates = lookup(items, get_first_parcels(inputs.parcels), MATCH_KEY, "inner")
    request = when(is_complete_match(), struct("order_number", "parcel_number"))
    comparison_df = candidates.groupBy(*ITEM_KEY).agg(
        *(
            best_match_value(request, f"{side}_placed", among=col(f"is_{side}")).alias(
                side
            )
            for side in versions
        )
    )
    old, new = col("old"), col("new")
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        *ITEM_KEY,
        when(old.isNull(), "add")
        .when(new.isNull(), "withdraw")
        .otherwise("change")
        .alias("correction"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in versions
            for name in ("order_number", "parcel_number")
        ),
    )
