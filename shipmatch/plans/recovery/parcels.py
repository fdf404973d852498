"""Cluster and prefilter the parcel archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from shipmatch.operators.components import find_component_roots
from shipmatch.operators.joins import lookup
from shipmatch.operators.matching import MATCH_KEY, RECORD_KEY, filter_valid_references
from shipmatch.operators.screening import (
    BLOOM_FILTER_SCHEMA,
    apply_bloom_filter,
    build_bloom_filter,
)
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.store import RunTable


def shipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into connected components, where two orders are connected if they share a parcel.

    The cluster id is the component's smallest order number. The placeholder reference 0 is ignored.
    """
    parcels = Inputs(spark, data_dir).parcels.filter(col("order_number") > 0)
    edges = (
        parcels.select("parcel_number", col("order_number").alias("node"))
        .dropna()
        .distinct()
    )
    # Represent each parcel by its smallest order number, so that the graph contains only order nodes.
    min_orders = edges.groupBy("parcel_number").agg(F.min("node").alias("parent"))
    edges = materialize(lookup(edges, min_orders, ["parcel_number"]))
    is_representative = col("node") == col("parent")

    orders = edges.groupBy("node").agg(count_if(is_representative).alias("parcels"))
    orders = orders.join(
        find_component_roots(edges.filter(~is_representative)), "node", "left"
    )
    orders = orders.select(
        col("node").alias("order_number"),
        least("node", "root").alias("cluster_id"),
        "parcels",
    )
    cluster_sizes = orders.groupBy("cluster_id").agg(
        count("*").alias("order_count"), F.sum("parcels").alias("parcel_count")
    )
    return lookup(orders, cluster_sizes, ["cluster_id"]).drop("parcels")


def open_order_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the parcel records that could still match an open item, including a few false positives.

    The Bloom filter of open match keys is written to ``output`` so that it can be reused on other archives.
    """
    inputs = Inputs(spark, data_dir)
    table = RunTable(
        spark, output or new_scratch_path(spark, "open_match_keys"), BLOOM_FILTER_SCHEMA
    )
    bloom_filter = table.add(build_bloom_filter(inputs.items, MATCH_KEY))
    candidates = apply_bloom_filter(
        filter_valid_references(inputs.parcels), bloom_filter, MATCH_KEY
    )
    return candidates.select(
        *RECORD_KEY, "order_number", "parcel_number", "recipient_zip"
    )
