"""Recover matches that have no reference, using recipient details and timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, explode, lit, lower, struct

from shipmatch.functions.keys import is_return
from shipmatch.functions.text import normalize_name
from shipmatch.functions.times import DAY, SECOND, to_micros, whole
from shipmatch.operators.joins import with_exists_flag, semi_join, anti_join, lookup
from shipmatch.operators.matching import RECORD_KEY, filter_valid_references
from shipmatch.operators.orders import FIRST_NAME, PLACED_AT, SURNAME
from shipmatch.operators.pairing import match_closest_first
from shipmatch.operators.selection import first_per_key
from shipmatch.operators.sequences import as_of_join_via_links
from shipmatch.operators.similarity import join_contained_names, join_similar_names
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize

MAX_DISPATCH_DELAY = 14 * DAY
PACKED_TOGETHER_WINDOW = DAY


def recipient_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each parcel without a valid reference to a recent open order with the same postcode, by name.

    The closest name within an edit distance of two is chosen. Ties are broken by latest order, then by smallest
    order number.
    """
    inputs = Inputs(spark, data_dir)
    label = normalize_name("recipient_name").alias("label")
    landed_at = to_micros("landed_at").alias("moment")
    parcels = inputs.parcels.filter(col("order_number").isNull())
    parcels = parcels.select(
        *RECORD_KEY, "parcel_number", "postcode", label, landed_at
    ).dropna(subset=["postcode", "label"])
    parcels = materialize(parcels)

    name = normalize_name(FIRST_NAME, SURNAME).alias("name")
    placed_at = to_micros(PLACED_AT).alias("moment")
    names = materialize(
        semi_join(inputs.recipients, parcels, ["postcode"])
        .select("orderid", "postcode", name)
        .dropna()
    )
    order_times = inputs.order_times.select(
        "orderid", placed_at, _min_order_tiebreaker(), "order_number"
    )

    probes = parcels.join(
        join_similar_names(parcels, names, "postcode"), ["postcode", "label"]
    )
    latest_orders = as_of_join_via_links(
        probes, names, order_times, ["postcode", "name"], ["orderid"]
    )
    candidates = latest_orders.filter(
        col("moment") - col("event.moment") <= MAX_DISPATCH_DELAY
    )
    best_matches = first_per_key(candidates, RECORD_KEY, ["distance", desc("event")])
    return best_matches.select(
        *RECORD_KEY,
        "parcel_number",
        "event.order_number",
        col("distance").alias("name_distance"),
    )


def combined_shipment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each open order that has no parcel with the same recipient's shipped order placed nearest in time."""
    inputs = Inputs(spark, data_dir)
    order_key = ["shop_key", "order_number"]
    header_key = ["shop_key", "orderid"]
    recipient_key = ["shop_key", "postcode", FIRST_NAME, SURNAME]
    order_times = materialize(
        with_exists_flag(
            inputs.order_times,
            filter_valid_references(inputs.parcels),
            ["order_number"],
            "labelled",
        )
    )
    recipients = materialize(
        inputs.recipients.dropna().join(
            order_times.select(*header_key, "labelled").distinct(), "orderid"
        )
    )
    with_parcel = recipients.filter("labelled")
    without_parcel = semi_join(
        recipients.filter("NOT labelled"), with_parcel, recipient_key
    ).join(order_times.filter("NOT labelled"), header_key)
    tracking_numbers = (
        inputs.matches.groupBy(*order_key)
        .agg(F.min("parcel_number").alias("parcel_number"))
        .dropna()
    )
    shipped_orders = lookup(
        order_times.filter("labelled"), tracking_numbers, order_key, "inner"
    )

    def explode_directions(df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.withColumn("direction", explode(lit([1, -1]))).select(
            "direction", *columns
        )

    signed_time = (col("direction") * to_micros(PLACED_AT)).alias("moment")
    probes = explode_directions(
        without_parcel, *recipient_key, signed_time, "order_number"
    )
    links = explode_directions(with_parcel, *recipient_key, "orderid")
    events = explode_directions(
        shipped_orders,
        *header_key,
        signed_time,
        _min_order_tiebreaker(),
        "order_number",
        "parcel_number",
    )
    neighbours = as_of_join_via_links(
        probes, links, events, [*recipient_key, "direction"], [*header_key, "direction"]
    )
    gap = col("moment") - col("event.moment")
    nearest = first_per_key(
        neighbours.filter(gap <= PACKED_TOGETHER_WINDOW),
        order_key,
        [gap, "event.order_number"],
    )
    return nearest.select(
        *order_key,
        col("event.order_number").alias("companion_order_number"),
        whole(gap, SECOND).alias("gap_seconds"),
        "event.parcel_number",
    )


def leftover_parcel_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match parcels without a valid reference one-to-one to open orders without a parcel, closest in time first.

    A pair is eligible if the postcodes are equal, the parcel's recipient name contains the order's surname, and
    the parcel record landed within ``MAX_DISPATCH_DELAY`` after the order was placed.
    """
    inputs = Inputs(spark, data_dir)
    records = inputs.parcels.dropna(subset="parcel_number")
    is_referenced_or_return = col("order_number").isNotNull() | is_return(
        "parcel_reference1"
    )
    parcels = anti_join(
        records.filter(~is_referenced_or_return),
        records.filter(is_referenced_or_return),
        ["parcel_number"],
    )
    label = lower("recipient_name").alias("label")
    landed_at = to_micros("landed_at").alias("moment")
    parcels = materialize(
        parcels.select("parcel_number", "postcode", label, landed_at)
        .dropna()
        .distinct()
    )

    name = lower(SURNAME).alias("name")
    placed_at = to_micros(PLACED_AT).alias("moment")
    order_times = anti_join(
        inputs.order_times, filter_valid_references(inputs.parcels), ["order_number"]
    )
    order_times = materialize(order_times.select("orderid", "order_number", placed_at))
    names = semi_join(
        inputs.recipients.filter(col(SURNAME) != ""), order_times, ["orderid"]
    )
    names = materialize(names.select("orderid", "postcode", name).distinct())

    # Filter to the names that appear on a parcel label before joining the order times.
    name_matches = materialize(join_contained_names(parcels, names, "postcode"))
    candidate_orders = semi_join(names, name_matches, ["postcode", "name"]).join(
        order_times, "orderid"
    )
    candidate_parcels = parcels.join(name_matches, ["postcode", "label"])
    join_key = struct("postcode", "name")
    return match_closest_first(
        candidate_parcels.withColumn("key", join_key),
        candidate_orders.withColumn("key", join_key),
        MAX_DISPATCH_DELAY,
    )


def _min_order_tiebreaker() -> Column:
    """Return a tiebreaker that favours the smallest order number, as an as-of join picks the greatest tied event."""
    return bitwise_not("order_number").alias("preference")
