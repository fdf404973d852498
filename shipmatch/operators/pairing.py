"""Greedy one-to-one matching of parcels to earlier orders, smallest time gap first.

The algorithm is sequential, but most of its decisions are local. The rows of a key form a timeline, and timelines
that share an order or parcel form a cluster. Each iteration splits the clusters into time slices and accepts the
matches that no row in another slice could affect. Only unresolved rows continue to the next iteration.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, pmod, xxhash64

from shipmatch.operators.closest_pairs import ORDER, PARCEL, Row, find_closest_pairs
from shipmatch.operators.components import find_component_roots
from shipmatch.operators.joins import semi_join, lookup, union_by_name
from shipmatch.operators.sequences import numbered
from shipmatch.scratch import materialize
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_SLICE = 200_000
# Each input row is either a parcel or an order, so one of these columns is always null.
PAIR_KEY = ("parcel_number", "order_number")
PAIRS = "parcel_number string, order_number bigint, gap_seconds bigint"
_ID_COLUMN_BY_SIDE = {ORDER: "order_number", PARCEL: "parcel_number"}
# Rank of the sentinel that represents rows outside a slice. It sorts first in every tie.
_OUTSIDE_SLICE = -1


def match_closest_first(
    parcels: DataFrame,
    orders: DataFrame,
    max_gap: int,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Greedily accept pairs sorted by gap, parcel and order, skipping those with an already matched side.

    Both inputs have a ``key``, a ``moment`` in microseconds and a parcel or order number, which may span several rows.
    A pair is eligible if it shares a key and the parcel follows the order within ``max_gap``. Gaps are in whole seconds.
    """

    def match_bucket(table: pa.Table) -> pa.Table:
        column_types = {
            "parcel_number": pa.string(),
            "order_number": pa.int64(),
            "gap_seconds": pa.int64(),
        }
        return pa.Table.from_pylist(
            _match_slices(table.to_pylist(), max_gap), pa.schema(column_types)
        )

    pending = _with_clusters(union_by_name(parcels, orders))
    matched_dfs = []
    pending_count = pending.count()
    while pending_count or not matched_dfs:
        num_buckets = max(
            pending.sparkSession.sparkContext.defaultParallelism,
            4 * pending_count // slice_rows,
        )
        sliced = _assign_slices(pending, slice_rows).withColumn(
            "bucket", pmod(xxhash64("cluster", "slice"), num_buckets)
        )
        results = materialize(
            sliced.groupBy("bucket").applyInArrow(match_bucket, PAIRS)
        )
        matched_dfs.append(results.dropna())
        pending = materialize(
            semi_join(pending, results.filter("gap_seconds IS NULL"), PAIR_KEY)
        )
        previous_count = pending_count
        pending_count = pending.count()
        # No progress means every decision depends on a slice boundary, so grow the slices to move the boundaries.
        slice_rows += 0 if pending_count < previous_count else slice_rows // 2 + 1
    return union_by_name(*matched_dfs)


def _with_clusters(df: DataFrame) -> DataFrame:
    """Add a ``cluster`` id for connected keys. Hash collisions are harmless, as they only merge unrelated clusters."""
    df = materialize(
        df.select(*PAIR_KEY, "key", "moment")
        .distinct()
        .withColumn("node", xxhash64("key"))
    )
    parents = df.groupBy(*PAIR_KEY).agg(F.min("node").alias("parent"))
    roots = find_component_roots(lookup(df, parents, PAIR_KEY).filter("node != parent"))
    return materialize(
        lookup(df, roots, ["node"]).withColumn("cluster", coalesce("root", "node"))
    )


def _assign_slices(df: DataFrame, slice_rows: int) -> DataFrame:
    ranked = numbered(df, ["cluster"], ["moment", *PAIR_KEY, "key"], "place")
    ranked = materialize(
        ranked.withColumn("slice", expr(f"(place - 1) div {slice_rows}"))
    )
    last_slices = ranked.groupBy("cluster").agg(F.max("slice").alias("last_slice"))
    multi_slice_flags = ranked.groupBy(*PAIR_KEY).agg(
        (F.min("slice") < F.max("slice")).alias("is_spread")
    )
    return lookup(lookup(ranked, last_slices, ["cluster"]), multi_slice_flags, PAIR_KEY)


def _concatenate_timelines(
    rows: list[dict], ranks: dict
) -> tuple[list[Row], list[Row], set[tuple[int, int]]]:
    """Return the sorted orders, sorted parcels and unresolved entries, with timelines offset so they cannot interact."""
    moments_by_slice = defaultdict(list)
    for row in rows:
        moments_by_slice[row["cluster"], row["slice"]].append(row["moment"])
    slice_bounds = {
        slice_key: {ORDER: min(moments), PARCEL: max(moments)}
        for slice_key, moments in moments_by_slice.items()
    }
    offsets = {}
    rows_by_side = {ORDER: set(), PARCEL: set()}
    unresolved = set()
    for row in rows:
        offset = offsets.setdefault((str(row["key"]), row["slice"]), len(offsets) << 66)
        side, other_side = (
            (ORDER, PARCEL) if row["parcel_number"] is None else (PARCEL, ORDER)
        )
        rank = ranks[row[_ID_COLUMN_BY_SIDE[side]]]
        rows_by_side[side].add((offset + row["moment"], rank))
        if row["is_spread"]:
            unresolved.add((side, rank))
        # Add a boundary sentinel: a parcel may match an order in an earlier slice, and an order a parcel in a later one.
        if row["slice"] != (0 if side == PARCEL else row["last_slice"]):
            rows_by_side[other_side].add(
                (
                    offset + slice_bounds[row["cluster"], row["slice"]][other_side],
                    _OUTSIDE_SLICE,
                )
            )
            unresolved.add((other_side, _OUTSIDE_SLICE))
    return sorted(rows_by_side[ORDER]), sorted(rows_by_side[PARCEL]), unresolved


def _match_slices(rows: list[dict], max_gap: int) -> list[dict]:
    """Return the final matches in these slices, plus a row with only an id for each unresolved order or parcel."""
    ids_by_side = {
        side: sorted({row[id_column] for row in rows} - {None})
        for side, id_column in _ID_COLUMN_BY_SIDE.items()
    }
    ranks = {
        id_value: rank
        for ids in ids_by_side.values()
        for rank, id_value in enumerate(ids)
    }
    matches, unresolved = find_closest_pairs(
        *_concatenate_timelines(rows, ranks), max_gap
    )
    return [
        {
            "parcel_number": ids_by_side[PARCEL][parcel_rank],
            "order_number": ids_by_side[ORDER][order_rank],
            "gap_seconds": gap,
        }
        for gap, parcel_rank, order_rank in matches
    ] + [
        {_ID_COLUMN_BY_SIDE[side]: ids_by_side[side][rank]}
        for side, rank in unresolved
        if rank != _OUTSIDE_SLICE
    ]
