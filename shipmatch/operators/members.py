"""Pivot JSON objects with dynamic keys into columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, map_from_entries

from shipmatch.operators.selection import with_column_no_pushdown


def pivot_members(df: DataFrame) -> DataFrame:
    """Replace ``members`` with one column per key, sorted by key. Triggers a Spark job to infer the schema.

    Spark column names are case-insensitive. When keys collide, the most frequent one keeps its name and the
    others get trailing underscores, as do keys that collide with an existing column.
    """
    base_columns = [name for name in df.columns if name != "members"]
    key_counts = (
        df.select(explode("members.key").alias("key")).groupBy("key").count().collect()
    )
    column_names = _resolve_column_names(
        [
            key
            for key, _ in sorted(key_counts, key=lambda row: (-row["count"], row.key))
        ],
        base_columns,
    )
    mapped_df = with_column_no_pushdown(df, "members", map_from_entries("members"))
    member_map = mapped_df["members"]
    return mapped_df.select(
        *base_columns,
        *(member_map[key].alias(name) for key, name in sorted(column_names.items()))
    )


def _resolve_column_names(
    keys: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    used_names = {name.lower() for name in reserved_names}
    column_names = {}
    for key in keys:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[key] = name
    return column_names
