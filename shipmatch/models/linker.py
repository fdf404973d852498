"""Link parcels to orders using only the postcode, name and landing time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from shipmatch.functions.text import normalize_name, clean_postcode
from shipmatch.functions.times import DAY, HOUR, to_micros
from shipmatch.models.fitting import (
    bucketize,
    fit_classifier,
    is_held_out,
    save_and_reload_model,
    with_probability,
)
from shipmatch.operators.joins import with_exists_flag, lookup, union_by_name
from shipmatch.operators.matching import RECORD_KEY
from shipmatch.operators.orders import (
    FIRST_NAME,
    PLACED_AT,
    SURNAME,
    filter_numbered_orders,
)
from shipmatch.operators.selection import first_per_key
from shipmatch.operators.sequences import as_of_join
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize, new_scratch_path, stored_copy
from shipmatch.session import use_small_tasks
from shipmatch.sources.folders import Folder

# Field combinations on which a shipping label can match an order. Each tolerates a different kind of data entry error.
BLOCKING_KEYS = (
    ("postcode", "first", "last"),
    ("postcode", "last"),
    ("postcode", "first"),
    ("initial", "last"),
    ("postcode",),
)
# (direction, offset) searches per blocking key: backward from the landing time and from a day earlier, and forward.
NEIGHBOR_SEARCHES = ((1, 0), (1, DAY), (-1, 0))
DELAY_BOUNDS_HOURS = (-72, -24, 0, 6, 12, 24, 36, 48, 72, 120, 192, 384)
FEATURES = ("clues", "crowd", "delay")
# Skew threshold: keys with more orders and parcels are split across tasks. Counting per hash bucket catches them all.
MOST_ROWS_PER_CLUE = 100_000
BLOCKING_KEY_BUCKETS = 2**15


def parcel_order_linker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely order for parcels without a valid reference and for a 20% holdout of those with one.

    The remaining correctly referenced parcels train a classifier, saved to ``output``, that weights each type of
    match and each delay. ``score`` is its predicted probability for the selected order.
    """
    inputs = Inputs(spark, data_dir)
    lines_df = filter_numbered_orders(inputs.lines)
    order_number = col("order_number")
    train_test_split = when(is_held_out(), "test").otherwise("train")
    subset = when(order_number.isNull(), "unlabelled").when(
        col("known"), train_test_split
    )
    parcels_df = with_exists_flag(
        inputs.parcels, lines_df, ["order_number"], "known"
    ).select(
        *RECORD_KEY,
        subset.alias("subset"),
        order_number.alias("true_number"),
        "postcode",
        regexp_replace("recipient_name", r"\A([^;,]*)[;,](.*)\z", "$2 $1").alias(
            "name"
        ),
        to_micros("landed_at").alias("landed"),
    )
    parcels_df = stored_copy(
        _with_surrogate_key(
            _normalize_name_and_postcode(parcels_df.dropna(subset="subset"))
        ),
        "parcels",
    )
    records_df = (
        parcels_df.select("parcel", *RECORD_KEY, "subset", "true_number")
        .repartition("parcel")
        .distinct()
    )
    candidates_df = _generate_candidate_pairs(
        parcels_df, lines_df, inputs.table("order_headers")
    ).join(records_df, "parcel")
    with use_small_tasks(
        spark, len(BLOCKING_KEYS) * (parcels_df.count() + inputs.lines.count())
    ):
        candidates_df = stored_copy(candidates_df.drop("parcel"), "candidates")

    is_train = col("subset") == "train"
    train_df = candidates_df.filter(is_train).withColumn(
        "right", order_number == col("true_number")
    )
    folder = Folder(spark, output or new_scratch_path(spark, "linker"))
    model = save_and_reload_model(fit_classifier(train_df, FEATURES, "right"), folder)
    scored_df = with_probability(
        candidates_df.filter(~is_train).select(*RECORD_KEY, "order_number", *FEATURES),
        model,
        "score",
    )
    best_match_df = first_per_key(scored_df, RECORD_KEY, [desc("score"), order_number])
    predictions_df = parcels_df.filter(~is_train).join(
        best_match_df, list(RECORD_KEY), "left"
    )
    return predictions_df.select(
        *RECORD_KEY, "subset", order_number.alias("predicted_order_number"), "score"
    )


def _with_surrogate_key(parcels_df: DataFrame) -> DataFrame:
    """Add ``parcel``, a surrogate key for a record and its order reference. Duplicates share the same key."""
    df = parcels_df.repartition(*RECORD_KEY).withColumn(
        "parcel", monotonically_increasing_id()
    )
    return df.withColumn(
        "parcel", F.min("parcel").over(Window.partitionBy(*RECORD_KEY, "true_number"))
    )


def _normalize_name_and_postcode(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"postcode": clean_postcode("postcode"), "name": normalize_name("name")}
    )


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Emit a row per non-null key in ``BLOCKING_KEYS``, with its index (``kind``) and hash (``clue``).

    Expects normalized ``postcode`` and ``name`` columns.
    """
    name_parts = {
        "first": substring_index("name", " ", 1),
        "last": substring_index("name", " ", -1),
    }
    name_parts_df = df.withColumns(name_parts | {"initial": substring("name", 1, 1)})

    def hash_key(key_index: int, key_cols: tuple[str, ...]) -> Column:
        return when(concat(*key_cols).isNotNull(), xxhash64(lit(key_index), *key_cols))

    exploded_keys = posexplode(
        array(
            *(
                hash_key(key_index, key_cols)
                for key_index, key_cols in enumerate(BLOCKING_KEYS)
            )
        )
    )
    return name_parts_df.select(
        *df.columns, exploded_keys.alias("kind", "clue")
    ).dropna(subset="clue")


def _generate_candidate_pairs(
    parcels_df: DataFrame, lines_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Pair each parcel with the nearest orders in time for each of its blocking keys, and compute ``FEATURES``.

    There is no cutoff on the delay or the block size (``crowd``); the model weights both. Orders with the same
    key and timestamp (including null) are indistinguishable to it, so only the highest order number is kept.
    """
    order_times_df = headers_df.groupBy("orderid").agg(
        to_micros(F.min(PLACED_AT)).alias("placed")
    )
    full_name = concat_ws(" ", FIRST_NAME, SURNAME).alias("name")
    orders_df = (
        lines_df.select("orderid", "order_number", "postcode", full_name)
        .distinct()
        .join(order_times_df, "orderid", "left")
    )
    orders_df = stored_copy(
        _normalize_name_and_postcode(orders_df.drop("orderid")), "recipients"
    )
    join_inputs = (
        _explode_blocking_keys(parcels_df).select("clue", "parcel", "kind", "landed"),
        _explode_blocking_keys(orders_df).select("clue", "order_number", "placed"),
    )
    join_inputs = [
        df.withColumn("bucket", pmod("clue", lit(BLOCKING_KEY_BUCKETS)))
        for df in join_inputs
    ]
    bucket_sizes_df = union_by_name(*join_inputs).groupBy("bucket").count()
    skewed_buckets_df = materialize(
        bucket_sizes_df.filter(col("count") > MOST_ROWS_PER_CLUE).select("bucket")
    )

    def filter_by_skew(join_type: str) -> list[DataFrame]:
        return [
            df.join(broadcast(skewed_buckets_df), "bucket", join_type).drop("bucket")
            for df in join_inputs
        ]

    matches_df = _join_by_blocking_key(*filter_by_skew("left_anti"))
    if not skewed_buckets_df.isEmpty():
        matches_df = union_by_name(
            matches_df, _join_by_skewed_blocking_key(*filter_by_skew("left_semi"))
        )
    # Bucketizing is monotonic, so it can be applied before the min and max aggregations.
    bucketized_df = matches_df.dropna(subset="order_number").select(
        "parcel",
        "order_number",
        call_function("shiftleft", lit(1), col("kind")).alias("clues"),
        bucketize(col("crowd"), (2, 3, 6, 20, 100)).alias("crowd"),
        bucketize((col("landed") - col("placed")) / HOUR, DELAY_BOUNDS_HOURS).alias(
            "delay"
        ),
    )
    grouped_pairs = bucketized_df.repartition("parcel").groupBy(
        "parcel", "order_number"
    )
    return grouped_pairs.agg(
        bit_or("clues").alias("clues"),
        F.min("crowd").alias("crowd"),
        F.max("delay").alias("delay"),
    )


def _join_by_blocking_key(probes_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Join each probe to its ``NEIGHBOR_SEARCHES`` matches and its key's undated order, adding block size as ``crowd``.

    The probes and orders of each blocking key are shuffled once, into a single timeline that serves all searches.
    """
    timeline_df = union_by_name(
        probes_df.withColumnRenamed("landed", "moment"),
        orders_df.withColumnRenamed("placed", "moment"),
    )
    event_time = col("moment")
    order_number = col("order_number")
    key_window = Window.partitionBy("clue")

    def find_nearest_order(direction: int, offset: int) -> Column:
        ordered_window = key_window.orderBy(
            event_time if direction > 0 else event_time.desc_nulls_first()
        )
        order = struct(
            (direction * event_time).alias("moment"),
            order_number,
            event_time.alias("placed"),
        )
        dated_order = when(order_number.isNotNull() & event_time.isNotNull(), order)
        return F.max(dated_order).over(
            ordered_window.rangeBetween(Window.unboundedPreceding, -offset)
        )

    full_window = key_window.orderBy(event_time).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbor_cols = {
        f"look_{i}": find_nearest_order(*search)
        for i, search in enumerate(NEIGHBOR_SEARCHES)
    }
    block_stats = {
        "crowd": count(order_number).over(full_window),
        "undated": F.max(when(event_time.isNull(), order_number)).over(full_window),
    }
    neighbors_df = timeline_df.withColumns(neighbor_cols | block_stats).filter(
        col("parcel").isNotNull()
    )
    undated_order = struct(
        col("undated").alias("order_number"), lit(None).cast("long").alias("placed")
    )
    matches = array_distinct(
        array(
            *(
                struct(f"{name}.order_number", f"{name}.placed")
                for name in neighbor_cols
            ),
            undated_order,
        )
    )
    return neighbors_df.select(
        "parcel", "kind", event_time.alias("landed"), "crowd", inline(matches)
    )


def _join_by_skewed_blocking_key(
    probes_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Join like ``_join_by_blocking_key``, using extra shuffles to handle keys that are too large for one task."""
    dedup_aggs = F.max("order_number").alias("order_number"), count("*").alias("alike")
    orders_df = materialize(orders_df.groupBy("clue", "placed").agg(*dedup_aggs))
    undated_order = F.max(when(col("placed").isNull(), col("order_number"))).alias(
        "undated"
    )
    block_stats_df = orders_df.groupBy("clue").agg(
        F.sum("alike").alias("crowd"), undated_order
    )
    probes_df = materialize(lookup(probes_df, block_stats_df, ["clue"], "inner"))

    direction = col("direction")
    searches = array(
        *(
            struct(lit(sign), lit(offset).cast("long"))
            for sign, offset in NEIGHBOR_SEARCHES
        )
    )
    searches_df = probes_df.select("*", inline(searches).alias("direction", "ago"))
    events_df = orders_df.dropna().select(
        "clue", "order_number", "placed", explode(lit([1, -1])).alias("direction")
    )
    neighbors_df = as_of_join(
        searches_df.withColumn("moment", direction * (col("landed") - col("ago"))),
        events_df.withColumn("moment", direction * col("placed")),
        ["clue", "direction"],
    )
    return union_by_name(
        neighbors_df.select(*probes_df.columns, "event.*"),
        probes_df.withColumn("order_number", col("undated")),
    )
