"""Predict at send time which accepted confirmations will fail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, pmod, struct, xxhash64

from shipmatch.functions.times import DAY, to_micros, timestamp_ntz_literal
from shipmatch.models.fitting import (
    bucketize,
    fit_classifier,
    save_and_reload_model,
    with_probability,
)
from shipmatch.operators.calls import FAILURE, PROCESS_KEY, get_final_statuses
from shipmatch.operators.joins import lookup
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID
from shipmatch.operators.orders import PLACED_AT
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.folders import Folder

DEFAULT_CUTOFF = datetime(2026, 2, 16)
AGE_BOUNDS_DAYS = (1, 2, 3, 4, 6, 8, 11)
STOREFRONT_BUCKETS = 4096
FEATURES = ("accepted_before", "storefront", "age", "several_orders")


def confirmation_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the failure ``risk`` of each accepted request from ``cutoff`` onward, and whether it ``failed``, if known.

    The classifier is trained on outcomes known before the cutoff and saved to ``output``. Its features include whether
    the item was previously accepted for the shop, the storefront the shop is confirming for, and the order's age.
    """
    inputs = Inputs(spark, data_dir)
    accepted_df = inputs.requests.filter("accepted").select(
        "request_id", *PROCESS_KEY, ITEM_ID, "sent_at"
    )
    with_status_df = lookup(
        _with_features(materialize(accepted_df.distinct()), inputs),
        get_final_statuses(inputs.lookups),
        PROCESS_KEY,
    )
    failed = (col("status") == FAILURE).alias("failed")
    requests_df = materialize(
        with_status_df.select(
            "request_id", "shop_key", "sent_at", "asked_at", failed, *FEATURES
        )
    )

    sent_before_cutoff = col("sent_at") < timestamp_ntz_literal(cutoff)
    train_df = requests_df.filter(
        sent_before_cutoff & (col("asked_at") < timestamp_ntz_literal(cutoff))
    )
    folder = Folder(spark, output or new_scratch_path(spark, "failure_risk"))
    model = save_and_reload_model(fit_classifier(train_df, FEATURES, "failed"), folder)
    scored_df = with_probability(requests_df.filter(~sent_before_cutoff), model, "risk")
    return scored_df.select("request_id", "shop_key", "failed", "risk")


def _with_features(accepted_df: DataFrame, inputs: Inputs) -> DataFrame:
    headers_df = inputs.table("order_headers").dropna(subset="orderid")
    headers_df = headers_df.groupBy("orderid").agg(
        F.max(struct(PLACED_AT, "winkel")).alias("header")
    )
    lines_df = lookup(
        inputs.lines.dropna(subset=ITEM_ID), headers_df, ["orderid"], "inner"
    )
    item_orders_df = lines_df.groupBy(ITEM_ID).agg(
        F.max("header").alias("header"),
        (F.min("orderid") != F.max("orderid")).alias("several_orders"),
    )
    first_sent_df = accepted_df.groupBy(*ITEM_KEY).agg(
        F.min("sent_at").alias("first_sent_at")
    )
    return lookup(
        lookup(accepted_df, first_sent_df, ITEM_KEY), item_orders_df, [ITEM_ID]
    ).withColumns(
        {
            "accepted_before": col("first_sent_at") < col("sent_at"),
            "storefront": pmod(
                xxhash64("shop_key", lower("header.winkel")), lit(STOREFRONT_BUCKETS)
            ),
            "age": bucketize(
                (to_micros("sent_at") - to_micros(f"header.{PLACED_AT}")) / DAY,
                AGE_BOUNDS_DAYS,
            ),
        }
    )
