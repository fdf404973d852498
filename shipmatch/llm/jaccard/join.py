"""Near-duplicate clustering: connected components of the document pairs that meet a Jaccard similarity threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from shipmatch.llm.corpus import (
    broadcast_if_small,
    read_corpus,
    text_key,
    exclude_documents,
)
from shipmatch.llm.jaccard.groups import (
    SETS_PER_BLOCK,
    assign_blocks,
    assign_groups,
    pack_blocks,
    explode_block_members,
    repack_blocks,
)
from shipmatch.llm.jaccard.matrix import find_candidate_group_pairs
from shipmatch.llm.jaccard.opening import BlockMatcher
from shipmatch.llm.jaccard.sets import (
    filter_candidate_sets,
    profile_documents,
    token_set_column,
)
from shipmatch.operators.components import find_component_roots
from shipmatch.operators.joins import lookup, union_by_name
from shipmatch.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75


def _build_profiles_and_blocks(
    docs: DataFrame, shingle_words: int, percent: int, piece_sets: int
) -> tuple[DataFrame, ...]:
    docs = docs.select(col("doc_id").cast("long"), "text")
    profiles = materialize(profile_documents(docs, shingle_words))
    candidates = materialize(
        filter_candidate_sets(docs, profiles, shingle_words, percent)
    )
    grouped = materialize(
        assign_groups(candidates).withColumn("root", lit(None).cast("long"))
    )
    assignments = materialize(
        assign_blocks(grouped, piece_sets).select("doc_id", "text_key", "place")
    )
    texts = docs.select("doc_id", text_key(), "text").join(
        broadcast_if_small(assignments), ["doc_id", "text_key"]
    )
    distinct_texts = texts.select("place", "doc_id", "text").distinct()
    return profiles, materialize(
        pack_blocks(
            distinct_texts.select("place", "doc_id", token_set_column(shingle_words))
        )
    )


def _exact_duplicate_edges(profiles: DataFrame) -> DataFrame:
    """Return an edge from each duplicate document to the smallest ``doc_id`` with an identical shingle set."""
    sets = profiles.filter("n_shingles > 0").select(
        col("doc_id").alias("node"), "digest", "n_shingles"
    )
    representatives = (
        sets.groupBy("digest")
        .agg(F.min("node").alias("parent"), count("*").alias("count"))
        .filter("count > 1")
    )
    size_columns = (col("n_shingles").alias(name) for name in ("n_shared", "n_union"))
    return (
        lookup(sets, representatives, ["digest"], "inner")
        .filter("node != parent")
        .select("node", "parent", *size_columns)
    )


def _initial_block_comparisons(
    blocks: DataFrame, groups: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Pair each block with the first block of each of its candidate groups."""
    targets = group_pairs.join(
        groups.select(col("group").alias("other"), "first"), "other"
    )
    comparisons = (
        blocks.select("place", "place.group")
        .join(targets, "group")
        .filter("place != first")
    )
    return (
        comparisons.select(least("place", "first"), greatest("place", "first"))
        .toDF("visitor", "place")
        .distinct()
    )


def _cross_component_comparisons(
    blocks: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Pair each block with every block of its candidate groups, except those with the same component root."""
    block_keys = blocks.select(
        struct("place.group", "place.root").alias("block"), "place"
    )
    subgroups = block_keys.select("block").distinct()
    subgroup_pairs = (
        group_pairs.join(
            subgroups.select(col("block.group"), col("block").alias("visiting")),
            "group",
        )
        .join(subgroups.select(col("block.group").alias("other"), "block"), "other")
        .filter("visiting <= block AND (visiting.root = block.root) IS NOT TRUE")
    )
    comparisons = (
        subgroup_pairs.join(block_keys.toDF("visiting", "visitor"), "visiting")
        .join(block_keys, "block")
        .filter("visitor < place")
    )
    return comparisons.select("visitor", "place")


def _split_groups_by_root(
    blocks: DataFrame, roots: DataFrame, piece_sets: int
) -> DataFrame:
    """Repack each group so that its large connected components get their own blocks."""
    members = lookup(
        explode_block_members(blocks),
        roots.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
    )
    members = materialize(members.withColumn("root", coalesce("root", "doc_id")))
    with_counts = lookup(
        members, members.groupBy("group", "root").count(), ["group", "root"]
    )
    labelled = with_counts.withColumn(
        "root", when(4 * col("count") > piece_sets, col("root"))
    )
    return repack_blocks(blocks, assign_blocks(labelled, piece_sets))


def _find_component_roots(
    blocks: DataFrame, duplicate_edges: DataFrame, percent: int, piece_sets: int
) -> DataFrame:
    """Find component roots in two passes.

    The first connects most of each cluster with a linear number of block comparisons. The second runs only the
    comparisons that could still merge components.
    """
    group_pairs = materialize(find_candidate_group_pairs(blocks, percent))
    matcher = BlockMatcher(percent)
    groups = blocks.groupBy("place.group").agg(
        F.min("place").alias("first"), count("*").alias("n_pieces")
    )
    edges = matcher.between(
        blocks, _initial_block_comparisons(blocks, groups, group_pairs)
    )
    roots = find_component_roots(
        union_by_name(duplicate_edges, matcher.inside(blocks), edges)
    )

    # The first pass is sufficient unless both groups of a pair have multiple blocks.
    large_groups = materialize(groups.filter("n_pieces > 1").select("group"))
    if large_groups.isEmpty():
        return roots
    remaining_blocks = blocks.join(
        broadcast_if_small(large_groups),
        col("place.group") == large_groups["group"],
        "left_semi",
    )
    remaining_blocks = materialize(
        _split_groups_by_root(remaining_blocks, roots, piece_sets)
    )
    edges = matcher.between(
        remaining_blocks, _cross_component_comparisons(remaining_blocks, group_pairs)
    )
    return find_component_roots(
        union_by_name(
            roots.withColumnRenamed("root", "parent"),
            matcher.inside(remaining_blocks),
            edges,
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    piece_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words; a shorter text has one shingle of all its words. Two documents match when
    the Jaccard similarity of their sets is at least ``percent`` percent. No match is missed, regardless of text
    length or group size: ``piece_sets`` only limits how many sets a task holds at once.

    A null, empty or blank text has an empty set and matches nothing. A row with a null ``doc_id`` also matches
    nothing, and its component is null. Rows that share an id, identical or not, are all kept and share a
    component. Other columns are ignored, and an empty input returns an empty result.
    """
    profiles, blocks = _build_profiles_and_blocks(
        docs, shingle_words, percent, piece_sets
    )
    roots = _find_component_roots(
        blocks, _exact_duplicate_edges(profiles), percent, piece_sets
    )
    clusters = lookup(profiles, roots.withColumnRenamed("node", "doc_id"), ["doc_id"])
    return clusters.select(
        "doc_id",
        "text_key",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    piece_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the edges of ``cluster_near_duplicates``: ``doc_id``, a smaller ``other_id``, ``n_shared``, ``n_union``.

    Documents with identical sets are represented by the smallest id, and the rest are paired only with it. Every
    match between distinct sets is listed, so the output is quadratic in the size of a near-duplicate cluster.
    """
    profiles, blocks = _build_profiles_and_blocks(
        docs, shingle_words, percent, piece_sets
    )
    matcher = BlockMatcher(percent, every_link=True)
    comparisons = _cross_component_comparisons(
        blocks, find_candidate_group_pairs(blocks, percent)
    )
    edges = union_by_name(
        _exact_duplicate_edges(profiles).distinct(),
        matcher.inside(blocks),
        matcher.between(blocks, comparisons),
    )
    return edges.withColumnsRenamed({"node": "doc_id", "parent": "other_id"})


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving the input columns.

    If several rows have that id, only one is kept. Rows with a null id belong to no cluster and are all kept.
    """
    clusters = cluster_near_duplicates(docs).filter("doc_id IS NOT NULL")
    counts = (
        clusters.filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    duplicate_ids = broadcast_if_small(materialize(counts.select("doc_id")))
    tied_docs = clusters.join(duplicate_ids, "doc_id", "left_semi")
    unique_docs = exclude_documents(
        docs, union_by_name(clusters.filter("doc_id != component_id"), tied_docs)
    )
    tied_rows = docs.select("doc_id", text_key(), struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    return unique_docs.union(
        tied_rows.groupBy("doc_id")
        .agg(min_by("row", "text_key").alias("row"))
        .select("row.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_key"
    )
