"""Set similarity self-join that finds all pairs with a Jaccard similarity of at least 0.5.

Uses the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with
members sorted by ascending frequency, two similar sets share a member in the first half of the larger set and
the first third of the smaller. Very frequent members sort last, so they do not generate candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    xxhash64,
)

from shipmatch.operators.joins import semi_join, lookup
from shipmatch.operators.sequences import numbered
from shipmatch.scratch import materialize


def find_overlapping_sets(memberships: DataFrame) -> DataFrame:
    """Find similar sets in rows of ``set`` and ``member``.

    Returns each pair once, with ``set_a``, ``set_b``, their sizes and the intersection size ``shared``.
    """
    memberships = memberships.select("set", "member").distinct()
    frequencies = (
        memberships.groupBy("member")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    with_frequency = materialize(lookup(memberships, frequencies, ["member"]))
    sets = materialize(_group_identical_sets(with_frequency))
    canonical_sets = sets.filter(col("set") == col("original")).select(
        "set", "size", "private"
    )
    shared_members = lookup(
        with_frequency.dropna(subset="frequency"), canonical_sets, ["set"], "inner"
    )
    ranked_members = numbered(shared_members, ["set"], ["frequency", "member"], "rank")
    ranked_members = materialize(
        ranked_members.select(
            "set", "size", "member", (col("private") + col("rank")).alias("rank")
        )
    )

    self_pairs = canonical_sets.select("set", "size", "set", "size", "size").toDF(
        "set_a", "size_a", "set_b", "size_b", "shared"
    )
    pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(ranked_members), ranked_members
    ).unionByName(self_pairs)
    canonical_mapping = sets.select("original", "set")
    expanded_pairs = pairs.join(
        canonical_mapping.toDF("set_a", "copy_a"), "set_a"
    ).join(canonical_mapping.toDF("set_b", "copy_b"), "set_b")
    unique_pairs = expanded_pairs.filter(
        (col("set_a") != col("set_b")) | (col("copy_a") < col("copy_b"))
    )
    return unique_pairs.select(
        col("copy_a").alias("set_a"),
        col("copy_b").alias("set_b"),
        "size_a",
        "size_b",
        "shared",
    )


def _group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Keep the sets with at least half their members in other sets, and map each to a canonical ``original``.

    Duplicate sets are detected by size and a 128-bit fingerprint. Only canonical sets enter the similarity join.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)]
    sets = memberships.groupBy("set").agg(
        count("*").alias("size"),
        count_if(col("frequency").isNull()).alias("private"),
        concat_ws(" ", count("*"), *hashes).alias("fingerprint"),
    )
    sets = sets.filter(2 * col("private") <= col("size"))
    return lookup(
        sets,
        sets.groupBy("fingerprint").agg(F.min("set").alias("original")),
        ["fingerprint"],
    )


def _generate_candidate_pairs(ranked_members: DataFrame) -> DataFrame:
    def select_prefix(divisor: int, side: str) -> DataFrame:
        prefix = ranked_members.filter((col("rank") - 1) * divisor <= col("size"))
        return prefix.select(
            "member", col("set").alias(f"set_{side}"), col("size").alias(f"size_{side}")
        )

    size_a, size_b = col("size_a"), col("size_b")
    is_a_smaller = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    candidates = (
        select_prefix(3, "a")
        .join(select_prefix(2, "b"), "member")
        .filter(is_a_smaller & (size_b <= 2 * size_a))
    )
    return candidates.drop("member").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, ranked_members: DataFrame
) -> DataFrame:
    members = ranked_members.select("set", "member")
    smaller_set_members = candidates.join(members.toDF("set_a", "member"), "set_a")
    shared_members = semi_join(
        smaller_set_members, members.toDF("set_b", "member"), ["set_b", "member"]
    )
    intersection_sizes = shared_members.groupBy(*candidates.columns).agg(
        count("*").alias("shared")
    )
    return intersection_sizes.filter(3 * col("shared") >= col("size_a") + col("size_b"))
