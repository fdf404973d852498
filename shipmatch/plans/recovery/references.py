"""Recover matches from parcel references and postcodes that contain small errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    min_by,
    size,
    struct,
)

from shipmatch.functions.keys import extract_numbers, is_return, item_tokens
from shipmatch.functions.text import clean_postcode
from shipmatch.operators.joins import with_exists_flag, semi_join, anti_join, lookup
from shipmatch.operators.matching import (
    ITEM_KEY,
    ITEM_ID,
    MATCH_KEY,
    RECORD_KEY,
    match,
    filter_valid_references,
)
from shipmatch.operators.orders import filter_numbered_orders
from shipmatch.operators.similarity import explode_single_edits
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize


def split_order_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that are matched to their order's first parcel but referenced only by other parcels."""
    inputs = Inputs(spark, data_dir)
    items = materialize(inputs.items.dropna(subset=ITEM_ID))
    item_refs = filter_valid_references(inputs.parcels).dropna(subset="parcel_number")
    item_refs = item_refs.withColumn(ITEM_ID, explode(item_tokens("parcel_reference1")))
    item_shops = items.groupBy(ITEM_ID, *MATCH_KEY).agg(
        collect_set("shop_key").alias("shop_keys")
    )
    referenced_items = lookup(
        item_refs, item_shops, [ITEM_ID, *MATCH_KEY], "inner"
    ).withColumn("shop_key", explode("shop_keys"))

    matched_parcel = col("parcel_number").alias("matched_parcel_number")
    matches = match(items, inputs.parcels).select(
        *ITEM_KEY, "order_number", matched_parcel
    )
    refs_by_item = lookup(
        referenced_items, matches, [*ITEM_KEY, "order_number"], "inner"
    ).groupBy(*matches.columns)
    comparison = refs_by_item.agg(
        min_by("parcel_number", struct(*RECORD_KEY)).alias("named_parcel_number"),
        count_distinct("parcel_number").alias("named_parcel_count"),
        bool_or(col("parcel_number").eqNullSafe(col("matched_parcel_number"))).alias(
            "agrees"
        ),
    )
    return comparison.filter(~col("agrees")).drop("agrees")


def postcode_tolerant_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose parcels for unmatched items whose postcode differs only in case, whitespace or punctuation."""
    inputs = Inputs(spark, data_dir)
    items = inputs.items.dropna(subset=ITEM_ID)
    items = materialize(
        with_exists_flag(
            items, filter_valid_references(inputs.parcels), MATCH_KEY, "matched"
        )
    )
    unmatched = anti_join(
        items.filter(~col("matched")), items.filter("matched"), ITEM_KEY
    )

    def normalize_postcodes(df: DataFrame) -> DataFrame:
        return df.withColumn("postcode", clean_postcode("postcode")).filter(
            col("postcode").isNotNull()
        )

    proposals = match(
        normalize_postcodes(unmatched), normalize_postcodes(inputs.parcels)
    ).withColumnRenamed("postcode", "clean_postcode")
    return proposals.select(
        *ITEM_KEY, "order_number", "parcel_number", "recipient_zip", "clean_postcode"
    )


def embedded_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match parcels to open orders by postcode and any number embedded in an invalid reference, excluding returns."""
    inputs = Inputs(spark, data_dir)
    unparsed_parcels = inputs.parcels.filter(
        col("order_number").isNull() & ~is_return("parcel_reference1")
    )
    embedded_number = explode(extract_numbers("parcel_reference1"))
    candidates = unparsed_parcels.dropna(subset="postcode").withColumn(
        "order_number", embedded_number
    )
    matches = semi_join(candidates, inputs.items, MATCH_KEY)
    return matches.select(
        *RECORD_KEY, "order_number", "parcel_number", "parcel_reference1"
    )


def reference_typo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match parcels with an unknown order number to open orders with the same postcode and a number one edit away.

    Each number's few hundred single-edit variants are equi-joined, so a postcode with many orders adds no cost.
    """
    inputs = Inputs(spark, data_dir)
    valid_parcels = filter_valid_references(inputs.parcels).dropna(subset="postcode")
    unmatched = anti_join(
        valid_parcels, filter_numbered_orders(inputs.lines), ["order_number"]
    )
    join_keys = ["typed_number", "postcode"]
    unmatched = materialize(
        unmatched.withColumnRenamed("order_number", join_keys[0]).select(
            *RECORD_KEY, *join_keys, "parcel_number"
        )
    )

    corrections = explode_single_edits(
        unmatched.select(*join_keys).distinct(), "typed_number", "order_number"
    )
    matched_corrections = semi_join(corrections, inputs.items, MATCH_KEY)
    candidates = matched_corrections.groupBy(*join_keys).agg(
        collect_set("order_number").alias("candidates")
    )
    return lookup(unmatched, candidates, join_keys, "inner").select(
        *RECORD_KEY,
        explode("candidates").alias("order_number"),
        "typed_number",
        "parcel_number",
        size("candidates").cast("long").alias("candidate_count"),
    )
