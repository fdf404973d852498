"""Fuzzy joins implemented as equi-joins on blocking keys that all true matches share, so no match is missed."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    from_json,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from shipmatch.operators.joins import lookup

NUMBER_CHARACTERS = "0123456789-"
MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5
MAX_BRUTE_FORCE_NAMES = 16
ANCHOR_LENGTH = 12


def explode_single_edits(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode each row into one row per number that is a single edit from ``input_col``, stored in ``output_col``.

    An edit inserts, deletes or substitutes a character, or transposes two adjacent ones. Different edits may
    produce the same number; the results are not deduplicated.
    """
    text = col(input_col).cast("string")
    pos = col("_at")
    new_char = col("_typed")
    prefix = left(text, pos)
    current_char = substring(text, pos + 1, 1)
    next_char = substring(text, pos + 2, 1)
    substituted = concat(prefix, new_char, substr(text, pos + 2))
    inserted = concat(prefix, new_char, substr(text, pos + 1))
    transposed = concat(prefix, next_char, current_char, substr(text, pos + 3))
    # Substituting an empty string is a deletion. Inserting one is a no-op, so use that slot for the transposition.
    edits = array(substituted, when(new_char == "", transposed).otherwise(inserted))
    edited_df = (
        df.withColumn("_at", explode(sequence(lit(0), F.length(text))))
        .withColumn("_typed", explode(lit(["", *NUMBER_CHARACTERS])))
        .withColumn("_edited", explode(edits))
        .filter(
            col("_edited").rlike(r"\A(0|-?[1-9][0-9]*)\z") & (col("_edited") != text)
        )
    )
    return edited_df.select(
        *df.columns, col("_edited").try_cast("long").alias(output_col)
    ).dropna(subset=output_col)


def join_similar_names(
    query_df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    """Return ``label`` and ``name`` pairs with the same join key and a Levenshtein ``distance`` of at most 2.

    For keys with few names, each query label is compared with every reference name. Otherwise each name is split
    into five segments, at least three of which survive two edits, and is only compared with labels that contain
    those three at the expected positions. This extends Li et al., "PASS-JOIN" (2011), which matches on one
    segment out of three.
    """
    names = reference_df.select(join_key, "name").distinct()
    key_flags = names.groupBy(join_key).agg(
        (count("*") > MAX_BRUTE_FORCE_NAMES).alias("crowded")
    )
    all_deltas = product(
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=MAX_EDIT_DISTANCE
    )
    length_deltas = [
        deltas for deltas in all_deltas if sum(map(abs, deltas)) <= MAX_EDIT_DISTANCE
    ]

    def with_signatures(
        df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
    ) -> DataFrame:
        splits = [
            [*edited, *deltas]
            for edited in combinations(range(NUM_SEGMENTS), MAX_EDIT_DISTANCE)
            for deltas in length_deltas
        ]
        splits_array = when(
            col("crowded"), from_json(lit(str(splits)), "array<array<int>>")
        )
        exploded_df = lookup(df, key_flags, [join_key], "inner").withColumn(
            "cut", explode_outer(splits_array)
        )
        signature = when(
            col("crowded"), _segment_signature(col(text_col), col("cut"))
        ).otherwise(0)
        return exploded_df.select(join_key, text_col, signature.alias("signature"))

    labels = with_signatures(
        query_df.select(join_key, "label").distinct(), "label", length_deltas
    )
    candidates = labels.join(
        with_signatures(names, "name", [(0, 0)]), [join_key, "signature"]
    )
    scored = candidates.select(
        join_key,
        "label",
        "name",
        levenshtein("label", "name", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return scored.filter(col("distance") >= 0).distinct()


def _segment_signature(text: Column, split: Column) -> Column:
    """Hash all but two segments of ``text``. ``split`` holds their indices, followed by their length deltas."""
    first, second, first_delta, second_delta = (split[i] for i in range(4))
    length = F.length(text) - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return (segment * length / NUM_SEGMENTS).cast("int")

    middle = substring(
        text,
        segment_start(first + 1) + first_delta + 1,
        segment_start(second) - segment_start(first + 1),
    )
    head = left(text, segment_start(first))
    tail = right(text, length - segment_start(second + 1))
    return xxhash64(first, second, length, head, middle, tail)


def join_contained_names(
    query_df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    """Return pairs with the same join key where the query ``label`` contains the non-empty reference ``name``.

    Candidates are found by joining each name's suffix (the anchor) to the label's substrings of the same length.
    """
    names = (
        reference_df.select(join_key, "name")
        .distinct()
        .withColumn("anchor", right("name", lit(ANCHOR_LENGTH)))
    )
    anchor_lengths = names.groupBy(join_key).agg(
        collect_set(F.length("anchor")).alias("lengths")
    )
    substrings = (
        lookup(
            query_df.select(join_key, "label").distinct(),
            anchor_lengths,
            [join_key],
            "inner",
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= F.length("label"))
        .withColumn(
            "at", explode(sequence(lit(1), F.length("label") - col("length") + 1))
        )
        .select(
            join_key,
            "label",
            substring("label", col("at"), col("length")).alias("anchor"),
        )
    )
    matches = substrings.join(names, [join_key, "anchor"]).filter(
        col("label").contains(col("name"))
    )
    return matches.select(join_key, "label", "name").distinct()
