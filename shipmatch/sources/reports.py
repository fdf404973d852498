"""Write audit reports as CSV under ``run_id=<n>/shop_key=<shop>/<report name>``.

Regardless of size, a report is a directory of part files (``part-00000.csv`` and so on) that share the same header.
Any CSV reader that accepts a directory can load it as one table.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    replace,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shipmatch.operators.joins import lookup
from shipmatch.operators.matching import ITEM_ID
from shipmatch.operators.selection import with_column_no_pushdown
from shipmatch.scratch import stored_copy
from shipmatch.sources.files import Files
from shipmatch.sources.folders import Folder
from shipmatch.sources.store import RUN_PARTITION_PREFIX
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Columns appended after the response fields, mapping report header to source column.
ORDER_COLUMNS = {
    "orderid": "order_number",
    ITEM_ID: ITEM_ID,
    "parcel_number": "parcel_number",
}
REPORT_KEY = ("shop_key", "report_name")
SHOP_PARTITION_PREFIX = "shop_key="
ROWS_PER_PART = 250_000
_UNSAFE_PATH_CHARS_RE = re.compile(r"[\x00-\x1f/\\:]|%(?=[0-9A-Fa-f]{2})")


def to_csv_line(fields: Column) -> Column:
    """Format a string array as a CSV record. Null becomes an empty field, and an empty string a pair of quotes."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def build_report_lines(df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Build a CSV ``line`` for each row, plus a header flagged ``is_header`` for each ``part`` of each report.

    A report's columns are the keys found in its responses, sorted and spelled verbatim, followed by the order columns.
    Each line is built from a single array, so the number of expressions does not grow with the number of keys.
    """
    keys_df = df.select(
        *REPORT_KEY, posexplode_outer("members.key").alias("place", "key")
    )
    num_parts = ceil(count_if(coalesce("place", lit(0)) == 0) / rows_per_part)
    layouts_df = keys_df.groupBy(*REPORT_KEY).agg(
        sort_array(collect_set("key")).alias("keys"), num_parts.alias("parts")
    )
    # Materialize so Spark knows the table's size and can broadcast a small one without first shuffling the rows.
    layouts_df = stored_copy(layouts_df, "layouts")
    headers_df = layouts_df.select(
        *REPORT_KEY,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        lit(True).alias("is_header"),
        to_csv_line(concat("keys", lit(list(ORDER_COLUMNS)))).alias("line"),
    )
    order_fields = array(
        *(col(name).cast("string") for name in ORDER_COLUMNS.values())
    ).alias("order")
    joined_df = lookup(
        df.select(*REPORT_KEY, "lookup_id", "members", order_fields),
        layouts_df,
        REPORT_KEY,
    )
    joined_df = with_column_no_pushdown(
        joined_df, "answer", map_from_entries("members")
    )
    line = to_csv_line(
        concat(transform("keys", lambda key: col("answer")[key]), "order")
    )
    return headers_df.union(
        joined_df.select(
            *REPORT_KEY, pmod(xxhash64("lookup_id"), "parts"), lit(False), line
        )
    )


def report_path(shop_key: str, report_name: str) -> str:
    """Return a report's path relative to its run directory.

    Only characters that are invalid in a path, or would be decoded as an escape sequence, are percent-encoded.
    """
    escaped_shop, escaped_name = (
        _UNSAFE_PATH_CHARS_RE.sub(lambda match: quote(match[0], ""), segment)
        for segment in (shop_key, report_name)
    )
    return f"{SHOP_PARTITION_PREFIX}{escaped_shop}/{escaped_name}"


def _write_parts(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for (shop_key, report_name, part), part_rows in groupby(rows, lambda row: row[:-1]):
        with Files(uri).writing(
            f"{report_path(shop_key, report_name)}/part-{part:05}.csv"
        ) as file:
            file.writelines(f"{row[-1]}\n".encode() for row in part_rows)
        yield pa.record_batch({"part": [part]})


def write_reports(
    df: DataFrame,
    reports_folder: Folder,
    run_id: int,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Publish a run's reports from materialized rows with ``REPORT_KEY``, ``lookup_id``, ``members`` and the order columns.

    Each part file is written and named by the task that holds its rows. A shop with no rows gets no report.
    """
    partition_columns = [*REPORT_KEY, "part"]
    lines_df = build_report_lines(df, rows_per_part).repartition(*partition_columns)
    sorted_df = lines_df.sortWithinPartitions(
        *partition_columns, desc("is_header")
    ).select(*partition_columns, "line")
    with reports_folder.publishing(f"{RUN_PARTITION_PREFIX}{run_id}") as staging_path:
        target = Folder(df.sparkSession, staging_path)
        target.create()
        sorted_df.mapInArrow(partial(_write_parts, target.uri), "part bigint").count()
