"""Interval joins that avoid a cross join, and overlap aggregation that avoids enumerating pairs at all."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    call_function,
    col,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shipmatch.operators.joins import union_by_name
from shipmatch.operators.sequences import with_running_aggregates, assign_range_slices
from shipmatch.scratch import materialize


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join distinct points to distinct intervals on ``keys`` and ``start <= moment < end``.

    Ranked by time, the points in an interval form a contiguous range, so only matching pairs are generated.
    """
    endpoints = intervals.select(
        *keys, struct("*").alias("span"), explode(array("start", "end")).alias("moment")
    )
    timeline = union_by_name(
        endpoints, points.select(*keys, struct("*").alias("point"), "moment")
    )
    order_by = ["moment", "point", "span"]
    is_point = col("point").isNotNull()
    sliced = assign_range_slices(timeline, keys, order_by)
    ranked = materialize(
        with_running_aggregates(
            sliced, keys, order_by, sums={"number": is_point.cast("long")}
        )
    )
    ranges = (
        ranked.filter(~is_point)
        .groupBy("span")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
    )
    point_rank = explode(sequence(col("low") + 1, "high")).alias("number")
    exploded_intervals = ranges.filter("low < high").select("span.*", point_rank)
    return (
        ranked.filter(is_point)
        .select("point.*", "number")
        .join(exploded_intervals, [*keys, "number"])
        .drop("number")
    )


def assign_overlap_join_points(
    intervals: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Explode each interval ``[start, end)`` into a few rows with its other columns, ``point`` and ``earlier``.

    Two overlapping intervals in a group share exactly one point with opposite ``earlier`` values; disjoint
    intervals share none. Totals per point and side therefore sum to totals over all overlapping intervals.

    Ranked by start, the intervals that start within a given one form a contiguous range. As in a segment tree,
    the range is split into aligned blocks of 2^level ranks, and each interval is sent to the blocks containing it.
    """
    columns = [name for name in intervals.columns if name not in ("start", "end")]
    ranges = materialize(
        _compute_start_rank_ranges(intervals, keys, id_column, columns)
    )
    max_range_length = ranges.agg(F.max(col("last") - col("own"))).first()[0] or 1

    level = col("level")
    own_block = call_function("shiftright", col("own"), level)
    low = own_block + 1
    high = call_function("shiftright", col("last") + 1, level)

    def build_join_point(block: Column, is_earlier: bool, condition: Column) -> Column:
        point = struct(level, block.alias("block"))
        return when(
            condition, struct(point.alias("point"), lit(is_earlier).alias("earlier"))
        )

    join_points = array(
        build_join_point(low, True, (low < high) & (low % 2 == 1)),
        build_join_point(high - 1, True, (low < high) & (high % 2 == 1)),
        build_join_point(own_block, False, col("begins_inside")),
    )
    ranges_by_level = ranges.withColumn(
        "level", explode(lit(list(range(max_range_length.bit_length()))))
    )
    return ranges_by_level.select(*columns, inline(array_compact(join_points)))


def _compute_start_rank_ranges(
    intervals: DataFrame, keys: Sequence[str], id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each overlapping interval's start rank (``own``) and the highest start rank before its end (``last``)."""
    endpoints = intervals.select(
        *columns, posexplode(array("end", "start")).alias("opens", "moment")
    )
    is_start = col("opens")
    order_by = ["moment", "opens", id_column]
    running_counts = with_running_aggregates(
        assign_range_slices(endpoints, keys, order_by),
        keys,
        order_by,
        sums={"started": is_start, "running": 2 * is_start - 1},
    )
    ranges = running_counts.groupBy(*columns).agg(
        F.min("started").alias("own"),
        F.max("started").alias("last"),
        bool_or((is_start == 1) & (col("running") > 1)).alias("begins_inside"),
    )
    return ranges.filter((col("last") > col("own")) | col("begins_inside"))
