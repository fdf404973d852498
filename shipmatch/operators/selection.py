"""Helpers for selecting the top rows per key and evaluating expensive columns only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_column``.

    Spark applies a row number limit both before and after the shuffle, so a hot key shuffles at
    most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop predicate pushdown from copying the expression into later filters."""
    return df.withColumn(name, explode(array(value)))
