"""Parse export files into parcel records, resolving columns from each file's own header.

Each file is first split into *raw records*, which hold the file's metadata columns, ``source_row``, ``record``
and ``positions`` (the header positions of the required columns). Row 0 is the header and exists even for an
empty file. ``positions`` is null for a file with an unclosed quote, as later record boundaries are unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    try_element_at,
    when,
)

from shipmatch.functions import delimited

# Required columns and file extension of an export.
EXPORT_COLUMNS = ("parcel_number", "parcel_reference1", "recipient_zip")
EXPORT_SUFFIX = ".csv"


def filter_export_files(export_files: DataFrame) -> DataFrame:
    """Keep the top-level CSV files in a raw file table and rename ``file_path`` to ``source_file``."""
    path = col("file_path")
    exports = export_files.filter(path.endswith(EXPORT_SUFFIX) & ~path.contains("/"))
    return exports.withColumnRenamed("file_path", "source_file")


def _header_positions(header: Column) -> Column:
    """Return the first 1-based header position of each of ``EXPORT_COLUMNS``, or 0 if it is missing."""
    names = transform(
        delimited.split_fields(coalesce(header, lit(""))), delimited.unquote
    )
    return array(
        *(array_position(names, column).cast("int") for column in EXPORT_COLUMNS)
    )


def _has_required_columns() -> Column:
    return coalesce(array_min("positions") > 0, lit(False))


def _with_split_records(files: DataFrame) -> DataFrame:
    split_files = files.withColumn(
        "records",
        delimited.split_records(delimited.strip_byte_order_mark(col("content"))),
    )
    is_malformed = delimited.has_unclosed_quote(try_element_at("records", lit(-1)))
    return split_files.withColumn(
        "positions",
        when(is_malformed, None).otherwise(_header_positions(get("records", 0))),
    )


def with_record_count(files: DataFrame) -> DataFrame:
    """Add ``record_count``, the number of parcel records in each file's ``content``, or 0 if it is unusable."""
    count = when(_has_required_columns(), size("records") - 1).otherwise(0)
    return _with_split_records(files).select(
        *files.columns, count.alias("record_count")
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Split the full text in each file's ``content`` column into raw records."""
    metadata_columns = [name for name in files.columns if name != "content"]
    records = posexplode_outer("records").alias("source_row", "record")
    exploded = _with_split_records(files).select(
        *metadata_columns, "positions", records
    )
    return exploded.withColumn(
        "source_row", coalesce("source_row", lit(0)).cast("long")
    )


def unusable_files(raw_records: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, with their ``header``, ``missing_columns`` and ``reason``."""
    missing_columns = (
        when(col("positions")[i] == 0, column)
        for i, column in enumerate(EXPORT_COLUMNS)
    )
    is_malformed = col("positions").isNull()
    return raw_records.filter(
        (col("source_row") == 0) & ~_has_required_columns()
    ).select(
        "source_file",
        when(~is_malformed, col("record")).alias("header"),
        concat_ws(",", *missing_columns).alias("missing_columns"),
        when(is_malformed, "open_quote").otherwise("missing_columns").alias("reason"),
    )


def parse_export_columns(raw_records: DataFrame) -> DataFrame:
    """Parse the records of usable files into ``EXPORT_COLUMNS``, keeping the header row of every file.

    Only header rows retain their ``record`` and ``positions`` values.
    """
    is_header = col("source_row") == 0
    records = raw_records.filter(is_header | _has_required_columns()).withColumn(
        "fields", delimited.split_fields(col("record"))
    )
    raw_fields = {
        column: get("fields", col("positions")[i] - 1)
        for i, column in enumerate(EXPORT_COLUMNS)
    }
    parsed_fields = {
        column: delimited.field_value(col(column)) for column in EXPORT_COLUMNS
    }
    header_only_columns = {
        name: when(is_header, col(name)) for name in ("record", "positions")
    }
    return (
        records.withColumns(raw_fields)
        .withColumns(parsed_fields | header_only_columns)
        .drop("fields")
    )


def drop_header_rows(parsed_records: DataFrame) -> DataFrame:
    """Drop the header rows and header-only columns from the output of ``parse_export_columns``."""
    return parsed_records.filter(col("source_row") > 0).drop("record", "positions")


def parse_parcel_records(raw_records: DataFrame) -> DataFrame:
    """Return the records of usable files with ``EXPORT_COLUMNS`` as untrimmed strings, keeping duplicates."""
    return drop_header_rows(parse_export_columns(raw_records))
