"""Tests that compare the generic operators with brute-force implementations on random data."""

import random
from collections import Counter
from itertools import combinations

import duckdb
from pyspark.sql.functions import greatest, least, levenshtein

from shipmatch.functions.times import SECOND
from shipmatch.operators.closest_pairs import find_closest_pairs
from shipmatch.operators.components import find_component_roots
from shipmatch.operators.intervals import assign_overlap_join_points
from shipmatch.operators.overlap import find_overlapping_sets
from shipmatch.operators.pairing import match_closest_first
from shipmatch.operators.sequences import as_of_join, group_into_batches
from shipmatch.operators.similarity import (
    join_contained_names,
    join_similar_names,
    explode_single_edits,
)
from tests.support import rows, count_shuffled_rows


def test_batches_are_full_except_last_and_preserve_row_order(spark):
    sizes = {"exact": 100, "one over": 101, None: 250}
    members = [(shop, n) for shop, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(
        random.Random(1).sample(members, len(members)), "shop string, n int"
    )
    batches = rows(
        group_into_batches(df, ["shop"], ["n"], ["n"]), "shop", "batch_no", "members.n"
    )
    assert [len(batch) for _, _, batch in batches] == [100, 100, 1, 100, 100, 50]
    assert [(shop, n) for shop, _, batch in batches for n in batch] == members


def test_as_of_join_returns_latest_event_at_or_before_probe(spark):
    rng = random.Random(2)
    samples = [
        (rng.choice([0, 0, 0, 1, None]), rng.randrange(25), n) for n in range(360)
    ]
    probes, events = samples[:300], samples[300:]
    dfs = (
        spark.createDataFrame(side, "key int, moment bigint, n int")
        for side in (probes, events)
    )
    for key, probe_ts, _, event in as_of_join(*dfs, ["key"]).collect():
        probes.pop()
        assert event == max(
            (
                (ts, n)
                for event_key, ts, n in events
                if event_key == key and ts <= probe_ts
            ),
            default=None,
        )
    assert not probes


def test_connected_components_handle_long_chains_and_stars(spark):
    nodes = random.Random(3).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    pairs = list(zip(nodes[800::2], nodes[801::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
        *pairs,
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, *pairs)
        for node in group
        if node != min(group)
    ]
    assert rows(find_component_roots(edges_df)) == sorted(expected)


def test_overlapping_intervals_join_exactly_once(spark):
    rng = random.Random(4)
    starts = [(rng.randrange(2), n, rng.randrange(200)) for n in range(200)]
    intervals = [
        (key, n, start, start + rng.choice([1, 1, 2, 9, 150]))
        for key, n, start in starts
    ]
    df = spark.createDataFrame(intervals, "key int, n int, start bigint, end bigint")
    ids_by_point = {}
    for key, n, point, is_earlier in assign_overlap_join_points(
        df, ["key"], "n"
    ).collect():
        ids_by_point.setdefault((key, point), ([], []))[is_earlier].append(n)
    pair_counts = Counter(
        frozenset((a, b))
        for later, earlier in ids_by_point.values()
        for a in later
        for b in earlier
    )
    overlapping = (
        pair
        for pair in combinations(intervals, 2)
        if max(x[2] for x in pair) < min(x[3] for x in pair)
    )
    assert pair_counts == Counter(
        frozenset((a[1], b[1])) for a, b in overlapping if a[0] == b[0]
    )


def test_finds_all_set_pairs_with_jaccard_similarity_of_at_least_half(spark):
    rng = random.Random(5)
    sets = [
        {0, *rng.sample(range(14), rng.randrange(10))} ^ {rng.choice([0, 99 + n])}
        for n in range(90)
    ]
    sets += [sets[0]] * 3
    df = spark.createDataFrame(
        [(n, member) for n, members in enumerate(sets) for member in members],
        "set int, member int",
    )
    actual_df = find_overlapping_sets(df).select(
        least("set_a", "set_b"), greatest("set_a", "set_b"), "shared"
    )
    pairs = (
        (m, n, len(a & b), len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
    )
    assert rows(actual_df) == [
        (m, n, shared)
        for m, n, shared, union in pairs
        if shared and 2 * shared >= union
    ]


def test_single_edits_are_exactly_the_numbers_at_edit_distance_one(spark):
    numbers = [0, 7, -5, 10, 100, 121, -30]
    actual_df = explode_single_edits(
        spark.createDataFrame([(n,) for n in numbers], "n bigint"), "n", "edited"
    ).distinct()
    query = f"FROM unnest({numbers}) a(n), range(-9999, 10000) b(m) WHERE damerau_levenshtein(n::TEXT, m::TEXT) = 1"
    assert rows(actual_df) == sorted(duckdb.sql(query).fetchall())


def generate_skewed_name_pairs(spark, seed):
    """Generate names and labels a few edits apart, mostly under one hot key, plus all their same-key pairs."""
    rng = random.Random(seed)
    names = {
        (int(n < 10), "".join(rng.choices("abc ", k=rng.randint(1, 18))))
        for n in range(150)
    }
    labels = set()
    for key, label in sorted(names) * 3:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(label))
            label = (
                label[:pos]
                + rng.choice(["", "a", "z"])
                + label[pos + rng.randrange(2) :]
            )
        labels.add((key, label or "z"))
    labels_df = spark.createDataFrame(labels, "key int, label string")
    dfs = labels_df, spark.createDataFrame(names, "key int, name string")
    return dfs, sorted(
        (key, label, name)
        for key, label in labels
        for name_key, name in names
        if name_key == key
    )


def test_join_similar_names_finds_all_pairs_within_two_edits(spark):
    dfs, pairs = generate_skewed_name_pairs(spark, 6)
    distances_df = spark.createDataFrame(
        pairs, "key int, a string, b string"
    ).withColumn("edits", levenshtein("a", "b"))
    assert rows(join_similar_names(*dfs, "key")) == rows(
        distances_df.filter("edits <= 2")
    )


def test_join_contained_names_finds_all_substring_matches(spark):
    dfs, pairs = generate_skewed_name_pairs(spark, 7)
    assert rows(join_contained_names(*dfs, "key")) == [
        (key, label, name) for key, label, name in pairs if name in label
    ]


def match_sequentially(parcels, orders, max_gap):
    """Greedily match (key, timestamp, number) rows, smallest gap first, as a reference implementation."""
    candidates = [
        ((landed_at - placed_at) // SECOND, parcel, order)
        for parcel_key, landed_at, parcel in parcels
        for order_key, placed_at, order in orders
        if parcel_key == order_key and 0 <= landed_at - placed_at <= max_gap
    ]
    matches = []
    for gap, parcel, order in sorted(candidates):
        if all(parcel != pair[0] and order != pair[1] for pair in matches):
            matches.append((parcel, order, gap))
    return sorted(matches)


def test_closest_pairs_in_single_slice_match_sequential_reference():
    rng = random.Random(8)
    for _ in range(1500):
        time_range, max_gap = rng.choice([2, 9, 40]), rng.randrange(12) * SECOND // 4
        parcels, orders = (
            sorted(
                {
                    (0, rng.randrange(time_range) * SECOND // 4, rng.randrange(12))
                    for _ in range(size)
                }
            )
            for size in rng.choices(range(14), k=2)
        )
        matches, _ = find_closest_pairs(
            [row[1:] for row in orders], [row[1:] for row in parcels], [], max_gap
        )
        assert sorted(
            (parcel, order, gap) for gap, parcel, order in matches
        ) == match_sequentially(parcels, orders, max_gap)


def test_range_slicing_does_not_change_matches(spark):
    rng = random.Random(9)
    samples = [
        (rng.choice("aaab"), rng.randrange(400) * SECOND // 3, rng.randrange(900))
        for _ in range(360)
    ]
    parcels = [(key, ts, str(number)) for key, ts, number in samples[:180]]
    orders = samples[180:]
    parcels_df = spark.createDataFrame(
        parcels, "key string, moment bigint, parcel_number string"
    )
    orders_df = spark.createDataFrame(
        orders, "key string, moment bigint, order_number bigint"
    )
    matches_df = match_closest_first(parcels_df, orders_df, 20 * SECOND, slice_rows=100)
    assert rows(matches_df) == match_sequentially(parcels, orders, 20 * SECOND)


def test_hot_key_is_matched_without_cartesian_product(spark):
    count, actual = 50_000, []
    orders_df = spark.range(count).selectExpr(
        "0 AS key", f"-id * {SECOND} AS moment", "id AS order_number"
    )
    parcels_df = spark.range(count).selectExpr(
        "0 AS key", f"id * {SECOND} AS moment", "string(id) AS parcel_number"
    )
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(
                match_closest_first(parcels_df, orders_df, 2**50).collect()
            ),
        )
        < 60 * count
    )
    assert sorted(actual) == sorted((str(n), n, 2 * n) for n in range(count))
