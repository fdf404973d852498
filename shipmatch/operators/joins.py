"""Skew-tolerant joins against tables with one row per key.

Unique keys on the right side prevent join fan-out. Adaptive query execution splits a hot key on the left
across tasks, but only when both sides read directly from their own shuffle. Null-safe equality guarantees
this, because the join then never shares its partitioning with an adjacent aggregation.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, octet_length

from shipmatch.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_ROW = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` with a null-safe join. It must have one row per key."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large history table to the keys present in ``batch``.

    The batch's distinct keys are materialized and their size is estimated. Small key sets are broadcast so the
    history is filtered without a shuffle, which is only worthwhile above ``MAX_BROADCAST_BYTES``.
    """
    batch_keys = materialize(batch.select(*keys).distinct())
    estimated_bytes = (
        batch_keys.agg(
            F.sum(octet_length(concat_ws("", *keys)) + BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    batch_keys = (
        broadcast(batch_keys) if estimated_bytes <= MAX_BROADCAST_BYTES else batch_keys
    )
    return lambda history: lookup(history, batch_keys, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def with_exists_flag(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's keys exist in ``other_df``."""
    existing_keys = other_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup(df, existing_keys, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result joins any number of inputs in a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
