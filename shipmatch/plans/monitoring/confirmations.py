"""Reconcile sent confirmations with the orders and check them for duplicates and overlaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shipmatch.functions.times import LARGEST_LONG, MILLISECOND, to_micros
from shipmatch.operators.calls import PROCESS_KEY, SUCCESS, get_accepted_processes
from shipmatch.operators.intervals import (
    join_points_to_intervals,
    assign_overlap_join_points,
)
from shipmatch.operators.joins import with_exists_flag, semi_join, lookup, union_by_name
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID
from shipmatch.operators.orders import DELETE, filter_numbered_orders
from shipmatch.operators.selection import top_n_per_key
from shipmatch.operators.sequences import as_of_join
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize

# If an item is in at most this many orders, each of its requests is joined directly to each of those orders.
FEW_ORDERS_THRESHOLD = 8
# Maximum anchor items per order. The rest are compared under the order's own join key, with the same result.
MAX_ANCHOR_ITEMS = 8


def orders_ready_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders whose items the marketplace has all confirmed, and which need not be sent again."""
    inputs = Inputs(spark, data_dir)
    successes = inputs.lookups.filter(
        (col("status") == SUCCESS) & col("entity_id").isNotNull()
    )
    confirmed = successes.groupBy("shop_key", col("entity_id").alias(ITEM_ID)).agg(
        F.min("asked_at").alias("at")
    )
    items = lookup(
        inputs.items.select(*ITEM_KEY, "orderid").distinct(), confirmed, ITEM_KEY
    )
    orders = items.groupBy("shop_key", "orderid").agg(
        count("*").alias("item_count"),
        F.max("at").alias("completed_at"),
        count("at").alias("confirmed"),
    )
    return orders.filter(col("confirmed") == col("item_count")).drop("confirmed")


def duplicate_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose shipment was accepted more than once, across shops, across runs or within one run."""
    accepted = Inputs(spark, data_dir).requests.filter(
        col("accepted") & col(ITEM_ID).isNotNull()
    )
    deduplicated = accepted.select(
        "request_id", "run_id", *ITEM_KEY, "sent_at"
    ).distinct()
    items = deduplicated.groupBy(ITEM_ID).agg(
        count("*").alias("request_count"),
        count_distinct("shop_key").alias("shop_count"),
        count_distinct("run_id").alias("run_count"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    cause = when(col("shop_count") > 1, "several_shops").when(
        col("run_count") > 1, "several_runs"
    )
    return items.filter(col("request_count") > 1).withColumn(
        "cause", cause.otherwise("same_run")
    )


def status_entity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status responses that do not match the submitted item, which the audit report would misattribute."""
    inputs = Inputs(spark, data_dir)
    submitted = get_accepted_processes(inputs.requests).select(
        *PROCESS_KEY, "request_id", col(ITEM_ID).alias("submitted_item")
    )
    problem = (
        when(col("request_id").isNull(), "unknown_process")
        .when(col("entity_id").isNull(), "no_entity")
        .when(~col("entity_id").eqNullSafe(col("submitted_item")), "other_entity")
    )
    joined = lookup(inputs.lookups.filter("successful"), submitted, PROCESS_KEY)
    responses = joined.select(
        "lookup_id",
        *PROCESS_KEY,
        "entity_id",
        "submitted_item",
        problem.alias("problem"),
    )
    return responses.dropna(subset="problem").distinct()


def _assign_join_keys(order_items: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign join keys (``venue``) to items so that any two items of the same order share a key.

    An order's anchor items (``hosts``) are its most requested item, plus any other top-ranked items that are in
    many orders. Each anchor has one join key of its own, however many orders contain it. The order's lower-ranked
    anchors and non-anchor items are replicated to that key with ``is_guest`` set, and are not compared with each
    other there. Non-anchor items also get an order-level key, under which they are compared with each other.
    """
    request_counts = materialize(
        order_items.join(requests.groupBy(ITEM_ID).count(), ITEM_ID)
    )
    item_stats = lookup(
        request_counts,
        request_counts.groupBy(ITEM_ID).agg(count("*").alias("n_orders")),
        [ITEM_ID],
    )
    item = col(ITEM_ID)
    sort_key = struct("count", ITEM_ID)
    top_items = top_n_per_key(
        item_stats, ["order_number"], [sort_key.desc()], MAX_ANCHOR_ITEMS, "rank"
    )
    anchor_items = top_items.filter(
        (col("rank") == 1) | (col("n_orders") > FEW_ORDERS_THRESHOLD)
    )
    anchors = anchor_items.groupBy("order_number").agg(
        sort_array(collect_list(sort_key), asc=False)[ITEM_ID].alias("hosts")
    )
    with_anchors = lookup(item_stats, anchors, ["order_number"]).withColumn(
        "shared_item", when(col("n_orders") > 1, item)
    )

    def build_join_key(prefix: str, key_id: Column, is_replica: Column) -> Column:
        return struct(
            concat(lit(f"{prefix} "), key_id).alias("venue"),
            is_replica.alias("is_guest"),
        )

    anchor_pos = array_position("hosts", item).cast("int")
    anchor_keys = transform(
        "hosts", lambda anchor: build_join_key("item", anchor, anchor != item)
    )
    order_key = build_join_key("order", col("order_number"), lit(False))
    join_keys = inline(
        when(anchor_pos > 0, F.slice(anchor_keys, 1, anchor_pos)).otherwise(
            array_append(anchor_keys, order_key)
        )
    )
    return with_anchors.select(ITEM_ID, "shared_item", join_keys).distinct()


def same_order_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that ran concurrently with another for the same order, which the marketplace cannot handle."""
    inputs = Inputs(spark, data_dir)
    request_cols = ["request_id", "shop_key", "run_id", ITEM_ID]
    join_cols = ["shop_key", "venue"]
    order_items = (
        filter_numbered_orders(inputs.lines)
        .select(ITEM_ID, "order_number")
        .dropna()
        .distinct()
    )

    start = to_micros("sent_at")
    end = start + col("elapsed_ms").cast("long") * MILLISECOND
    timed_requests = inputs.table("submit_responses").filter(col("elapsed_ms") > 0)
    intervals = timed_requests.select(
        *request_cols, start.alias("start"), end.alias("end")
    ).distinct()

    points = assign_overlap_join_points(
        materialize(
            intervals.join(_assign_join_keys(order_items, timed_requests), ITEM_ID)
        ),
        join_cols,
        "request_id",
    )
    side_cols = (~col("earlier")).alias("earlier"), col("is_guest").alias("meets_guest")
    counterparts = points.groupBy(*join_cols, "point", *side_cols, "shared_item")
    counterparts = counterparts.agg(
        count("*").alias("clashes"), F.min("request_id").alias("first_clash_id")
    )
    matches_replica = explode(
        when(col("is_guest"), lit([False])).otherwise(lit([False, True]))
    )
    probes = points.drop("shared_item").withColumn("meets_guest", matches_replica)
    overlaps = probes.join(
        counterparts, [*join_cols, "point", "earlier", "meets_guest"]
    )

    # Requests for an item shared by several orders can match under several join keys, so avoid double counting.
    first_overlap_id = F.min("first_clash_id").alias("first_clash_id")
    per_join_key = overlaps.groupBy(*request_cols, "shared_item", "venue").agg(
        F.sum("clashes").alias("clashes"), first_overlap_id
    )
    deduplicated_count = when(col("shared_item").isNull(), F.sum("clashes")).otherwise(
        F.max("clashes")
    )
    per_item = per_join_key.groupBy(*request_cols, "shared_item").agg(
        deduplicated_count.alias("clashes"), first_overlap_id
    )
    return per_item.groupBy(*request_cols).agg(
        F.sum("clashes").alias("clash_count"), first_overlap_id
    )


def closed_order_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted requests sent while their order was closed or deleted according to the change feed.

    Each request is as-of joined to the changes of every order that contains its item. Items in many orders use a
    range join instead, which matches each closed interval of those orders to just the requests sent within it.
    """
    inputs = Inputs(spark, data_dir)
    state = when(col("change_kind") == DELETE, "deleted").when(
        ~col("active_order").eqNullSafe(True), "closed"
    )
    changes = inputs.table("order_changes").filter(col("orderid").isNotNull())
    changes = changes.select(
        "orderid",
        to_micros("changed_at").alias("moment"),
        "change_id",
        "changed_at",
        state.alias("order_state"),
    )
    ever_closed = semi_join(
        inputs.lines, changes.dropna(subset="order_state"), ["orderid"]
    )
    order_items = ever_closed.select("orderid", ITEM_ID).dropna().distinct()
    skewed_items = (
        order_items.groupBy(ITEM_ID).count().filter(col("count") > FEW_ORDERS_THRESHOLD)
    )
    order_items = materialize(
        with_exists_flag(order_items, skewed_items, [ITEM_ID], "widespread")
    )
    accepted = (
        inputs.requests.filter("accepted")
        .select("request_id", *ITEM_KEY, "sent_at")
        .distinct()
    )
    accepted = materialize(
        semi_join(accepted, order_items, [ITEM_ID]).withColumn(
            "moment", to_micros("sent_at")
        )
    )

    joined = as_of_join(
        accepted.join(order_items.filter("NOT widespread"), ITEM_ID),
        changes,
        ["orderid"],
    )
    if not (skewed := order_items.filter("widespread")).isEmpty():
        intervals = _get_closed_intervals(semi_join(changes, skewed, ["orderid"])).join(
            skewed, "orderid"
        )
        joined = union_by_name(
            joined,
            join_points_to_intervals(
                semi_join(accepted, skewed, [ITEM_ID]), intervals, [ITEM_ID]
            ),
        )
    return joined.filter(col("event.order_state").isNotNull()).select(
        "request_id",
        "orderid",
        *ITEM_KEY,
        "sent_at",
        "event.change_id",
        "event.changed_at",
        "event.order_state",
    )


def _get_closed_intervals(changes: DataFrame) -> DataFrame:
    """Return each close or delete as an ``event``, valid from ``start`` until the order's next change at ``end``."""
    event = F.max(struct("moment", "change_id", "changed_at", "order_state")).alias(
        "closing"
    )
    effective_changes = materialize(
        changes.groupBy("orderid", col("moment").alias("start")).agg(event)
    )
    closings = effective_changes.filter("closing.order_state IS NOT NULL").withColumn(
        "moment", -col("start") - 1
    )
    with_next_change = as_of_join(
        closings,
        effective_changes.select("orderid", (-col("start")).alias("moment")),
        ["orderid"],
    )
    end = coalesce(-col("event.moment"), lit(LARGEST_LONG))
    return with_next_change.select(
        "orderid", "start", end.alias("end"), col("closing").alias("event")
    )
