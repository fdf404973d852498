"""Consolidate all audit reports into one table of when each item was confirmed and with which parcel."""

import csv
import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    instr,
    left,
    lit,
    map_filter,
    map_keys,
    nullif,
    regexp_extract,
    sort_array,
    split,
    to_json,
    try_make_timestamp_ntz,
)

from shipmatch.functions.payloads import REPORT_PREFIX
from shipmatch.functions.text import percent_decode
from shipmatch.operators.calls import PROCESS_ID_KEY, STATUS_KEYS
from shipmatch.operators.joins import anti_join, union_by_name
from shipmatch.scratch import materialize
from shipmatch.sources.files import Files
from shipmatch.sources.folders import Folder
from shipmatch.sources.import_tasks import list_tree
from shipmatch.sources.reports import ORDER_COLUMNS, SHOP_PARTITION_PREFIX
from shipmatch.sources.store import RunTable
from shipmatch.workers import arrow_schema, register_pickle_by_value

register_pickle_by_value(__name__)

# other_fields holds the values of other_keys, as a JSON object.
HISTORY_SCHEMA = """
    file string, shop_key string, shop_pattern string, run_at timestamp_ntz, order_number bigint,
    order_orderitemid string, parcel_number string, process_status_id string, entity_id string, status string,
    error_message string, other_keys string, other_fields string"""
NAMED_FIELDS = {"process_status_id": PROCESS_ID_KEY, **STATUS_KEYS}
RECORDS_SCHEMA = "file string, answer map<string, string>, order array<string>"
RECORDS_PER_BATCH = 2_000
_TIMESTAMP_PATTERN = r"\w{3} (\w{3} [ \d]\d \d\d-\d\d-\d\d \d{4})"


def _iter_report_records(folder: Files, file_name: str) -> Iterator[dict]:
    """Yield a report's records. If the file is malformed, end with a sentinel record that has no ``order``."""
    num_order_columns = len(ORDER_COLUMNS)
    with io.TextIOWrapper(
        io.BufferedReader(folder.open(file_name)), "utf-8", newline=""
    ) as stream:
        try:
            rows = filter(None, csv.reader(stream, strict=True))
            header = next(rows, [])
            if header[-num_order_columns:] != list(ORDER_COLUMNS):
                raise ValueError("The header does not end in the order columns.")
            for row in rows:
                response_fields = zip(
                    header[:-num_order_columns], row[:-num_order_columns], strict=True
                )
                yield {
                    "file": file_name,
                    "answer": {key: value for key, value in response_fields if value},
                    "order": row[-num_order_columns:],
                }
        except (csv.Error, ValueError):
            yield {"file": file_name}


def _read_reports(
    uri: str, schema: pa.Schema, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse the listed report files into Arrow batches.

    Spark's CSV reader applies one header to a whole scan, whereas each report has its own.
    """
    csv.field_size_limit(sys.maxsize)
    folder = Files(uri)
    records = (
        record
        for batch in files
        for name in batch["file"].to_pylist()
        for record in _iter_report_records(folder, name)
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(records, RECORDS_PER_BATCH)
    )


def _parse_report_path(prefix: str) -> dict[str, Column]:
    """Return columns that extract the shop key, shop pattern and run time from a report's path.

    A report is either a single file or a directory of part files, inside its shop's directory.
    """
    path_regex = rf"(?s)(?:\A|/)(?:{SHOP_PARTITION_PREFIX})?([^/]*)/{re.escape(prefix)}([^/]*)_{_TIMESTAMP_PATTERN}\.csv(?:/part-\d+\.csv)?\z"
    shop_key, shop_pattern, timestamp = (
        regexp_extract("file", path_regex, group) for group in (1, 2, 3)
    )
    month = (
        instr(lit("  JanFebMarAprMayJunJulAugSepOctNovDec"), left(timestamp, lit(3)))
        / 3
    )
    day, hour, minute, second, year = (
        get(split(timestamp, "[ -]+"), i).try_cast("int") for i in range(1, 6)
    )
    run_at = try_make_timestamp_ntz(year, month.cast("int"), day, hour, minute, second)
    return {
        "shop_key": percent_decode(shop_key),
        "shop_pattern": percent_decode(shop_pattern),
        "run_at": run_at,
    }


class AuditHistory:
    """Stores the rows of all loaded reports in ``records`` and lists invalid files in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records = RunTable(spark, f"{path}/records", HISTORY_SCHEMA)
        self.set_aside = RunTable(spark, f"{path}/set_aside", "file string")

    def read(self) -> DataFrame:
        return self.records.read().drop("run_id")

    def load(self, reports_dir: str, prefix: str = REPORT_PREFIX) -> None:
        """Ingest the reports under ``reports_dir`` that are not yet loaded, using only their paths and contents."""
        folder = Folder(self.spark, reports_dir)
        run_id = self.records.next_run_id()
        path_columns = _parse_report_path(prefix)
        all_files = self.spark.range(1, numPartitions=1).mapInArrow(
            partial(list_tree, folder.uri), "file string"
        )
        new_files = self.records.not_in_other_runs(
            materialize(all_files), ["file"], run_id
        )
        new_files = materialize(
            new_files.repartition(self.spark.sparkContext.defaultParallelism, "file")
        )
        read_reports = partial(_read_reports, folder.uri, arrow_schema(RECORDS_SCHEMA))
        records = materialize(
            new_files.filter(path_columns["run_at"].isNotNull()).mapInArrow(
                read_reports, RECORDS_SCHEMA
            )
        )

        invalid_files = union_by_name(
            new_files.filter(path_columns["run_at"].isNull()),
            records.filter("order IS NULL"),
        )
        self.set_aside.write(
            self.set_aside.not_in_other_runs(invalid_files, ["file"], run_id), run_id
        )
        response = col("answer")
        order_columns = {
            name: nullif(get("order", i), lit(""))
            for i, name in enumerate(ORDER_COLUMNS.values())
        }
        other_fields = map_filter(
            response, lambda key, _: ~key.isin(*NAMED_FIELDS.values())
        )
        derived_columns = {
            name: response[key] for name, key in NAMED_FIELDS.items()
        } | {
            "order_number": order_columns["order_number"].try_cast("long"),
            "other_keys": array_join(sort_array(map_keys(other_fields)), ","),
            "other_fields": to_json(other_fields),
        }
        self.records.write(
            anti_join(records, invalid_files, ["file"]).withColumns(
                path_columns | order_columns | derived_columns
            ),
            run_id,
        )
