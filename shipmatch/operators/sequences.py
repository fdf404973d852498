"""Skew-tolerant running aggregates, row numbering and as-of joins.

A window over a whole group would put the largest shop or order in a single task. Instead, rows are
range-partitioned into slices by sort key. Windows run within each slice, and one aggregate per group
and slice is carried forward to later slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shipmatch.operators.joins import semi_join, lookup, union_by_name
from shipmatch.scratch import materialize

SLICE_COLUMN = "_slice"
BATCH_SIZE = 100


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition id as ``SLICE_COLUMN``.

    Range bounds are sampled, so the result is checkpointed to give all readers the same slices.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, up to and including each row.

    Within a group, ``SLICE_COLUMN`` must be non-decreasing in ``order_by`` order. Summed values must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    values = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in values}
    # Structs compare equal even when their fields are null, so the window and the join can share one shuffle.
    sliced_df = sliced_df.withColumn("_group", struct(*keys))
    partition_keys = ["_group", SLICE_COLUMN]

    prior_slices_window = (
        Window.partitionBy("_group")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = struct(
        *(
            agg_funcs[name](name).over(prior_slices_window).alias(name)
            for name in values
        )
    )
    carry_df = (
        sliced_df.groupBy(*partition_keys)
        .agg(*(agg_funcs[name](value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            when(count("*").over(prior_slices_window) > 0, prior_aggregates).alias(
                "_carried"
            ),
        )
        .filter(col("_carried").isNotNull())
    )

    slice_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = sliced_df.withColumns(
        {
            name: agg_funcs[name](value).over(slice_window)
            for name, value in values.items()
        }
    )
    carry = col("_carried")
    running_sums = {name: col(name) + coalesce(carry[name], lit(0)) for name in sums}
    running_maxima = {name: greatest(col(name), carry[name]) for name in maxima}
    return (
        partial_df.join(carry_df, partition_keys, "left")
        .withColumns(running_sums | running_maxima)
        .drop("_group", "_carried")
    )


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_column``."""
    return with_running_aggregates(
        assign_range_slices(df, keys, order_by),
        keys,
        order_by,
        sums={output_column: lit(1)},
    ).drop(SLICE_COLUMN)


def batch_position_columns(
    row_number: Column, batch_size: int = BATCH_SIZE
) -> dict[str, Column]:
    """Return the 0-based ``batch_no`` and ``batch_pos`` columns for a 1-based row number."""
    return {
        "batch_no": call_function("div", row_number - 1, lit(batch_size)),
        "batch_pos": ((row_number - 1) % batch_size).cast("int"),
    }


def group_into_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each group into consecutive batches, returning one row per ``batch_no`` with its sorted ``members``."""
    batched_df = numbered(df, keys, order_by, "_number").withColumns(
        batch_position_columns(col("_number"), batch_size)
    )
    members = sort_array(collect_list(struct("batch_pos", *columns)))
    return batched_df.groupBy(*keys, "batch_no").agg(members.alias("members"))


def as_of_join(probes: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe to the latest event with the same keys at or before its ``moment``, without enumerating pairs.

    Both inputs need the keys and a ``moment``; negate the moments for a forward as-of join. The result
    has the probe columns plus ``event``, a struct of the event's moment and payload columns, or null.
    Ties on ``moment`` resolve to the event with the greatest payload values.
    """
    payload_columns = [name for name in events.columns if name not in (*keys, "moment")]
    event_structs = events.select(
        *keys, "moment", struct("moment", *payload_columns).alias("event")
    )
    timeline = event_structs.unionByName(probes, allowMissingColumns=True)
    order_by = ["moment", col("event").isNull()]
    # Salt with a row hash so that many rows with the same moment can spread across slices.
    sliced_df = assign_range_slices(
        timeline, keys, [*order_by, xxhash64(*timeline.columns)]
    )
    forward_filled = with_running_aggregates(
        sliced_df, keys, order_by, maxima={"_latest": col("event")}
    )
    return forward_filled.filter(col("event").isNull()).select(
        *probes.columns, col("_latest").alias("event")
    )


def as_of_join_via_links(
    probes: DataFrame,
    links: DataFrame,
    events: DataFrame,
    probe_keys: Sequence[str],
    event_keys: Sequence[str],
) -> DataFrame:
    """Run ``as_of_join`` through ``links``, a many-to-many bridge table between probe keys and event keys.

    Each link replicates its smaller side to the other side's key, which avoids fan-out for keys with many events
    and many links. A probe may therefore return several rows; the one with the greatest ``event`` is the latest.
    Key columns that exist on only one side are dropped from the result.
    """
    keys = list(dict.fromkeys([*probe_keys, *event_keys]))
    probe_only_keys, event_only_keys = (
        [key for key in keys if key not in other_keys]
        for other_keys in (event_keys, probe_keys)
    )

    def with_row_count(
        df: DataFrame, side_df: DataFrame, side_keys: Sequence[str], count_column: str
    ) -> DataFrame:
        return lookup(
            df,
            side_df.groupBy(*side_keys).agg(count("*").alias(count_column)),
            side_keys,
            "inner",
        )

    probes = materialize(probes)
    links = materialize(
        with_row_count(links.select(*keys), probes, probe_keys, "_probes").distinct()
    )
    events = materialize(semi_join(events, links, event_keys))
    links = with_row_count(links, events, event_keys, "_events")
    event_heavy_links, probe_heavy_links = (
        links.filter(condition).select(*keys)
        for condition in ("_probes < _events", "_probes >= _events")
    )

    replicated_probes = probes.join(event_heavy_links, list(probe_keys)).drop(
        *probe_only_keys
    )
    replicated_events = events.join(probe_heavy_links, list(event_keys)).drop(
        *event_only_keys
    )
    joined = as_of_join(
        union_by_name(probes, replicated_probes),
        union_by_name(
            semi_join(events, event_heavy_links, event_keys), replicated_events
        ),
        keys,
    )
    return joined.drop(*probe_only_keys, *event_only_keys)
