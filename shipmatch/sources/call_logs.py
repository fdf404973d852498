"""Read and write the sender's call logs, stored as directories of JSON Lines files."""

import io
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, sequence

from shipmatch.scratch import materialize, stored_copy
from shipmatch.sources.export_ranges import read_lines_in_range
from shipmatch.sources.files import Files
from shipmatch.sources.folders import Folder
from shipmatch.sources.import_tasks import LISTING_BATCH_SIZE, RecordBatches
from shipmatch.sources.tables import SCHEMAS, column_names, empty_dataframe
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Lineage columns: the source file's relative path, and a version built from its modification time and size.
ORIGIN_SCHEMA = "file string, file_version string"
ORIGIN_COLUMNS = column_names(ORIGIN_SCHEMA)
BYTES_PER_RANGE = 4 * 2**20
BYTES_PER_TASK = 32 * 2**20
FILES_PER_TASK = 10_000
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
UPLOAD_IN_PROGRESS_SUFFIX = "._COPYING_"


def append_log(entries_df: DataFrame, path: str) -> None:
    """Append log entries to ``path``, writing timestamps with microsecond precision."""
    entries_df.write.mode("append").option("timestampNTZFormat", TIME_FORMAT).json(path)


def read_log(
    spark: SparkSession, path: str, table_name: str, *extra_columns: str
) -> DataFrame:
    """Read all log entries under ``path``, using the schema of ``table_name`` plus any extra columns.

    A malformed line fails the read, because skipping it would cause its request to be sent again.
    """
    schema = ", ".join([SCHEMAS[table_name], *extra_columns])
    if not Folder(spark, path).has(""):
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("timestampNTZFormat", TIME_FORMAT)
    return reader.json(path, mode="FAILFAST", recursiveFileLookup=True)


def load_log(
    spark: SparkSession,
    path: str,
    table_name: str,
    *extra_columns: str,
    bytes_per_range: int = BYTES_PER_RANGE,
) -> DataFrame:
    """Materialize the same entries as ``read_log``, plus the ``ORIGIN_SCHEMA`` columns. Optimized for many small files.

    Spark's reader holds the whole file listing in one process and launches a task for every few files, however small.
    Here the executors list and read the files, each task handling thousands of small files or a few byte ranges of a
    large one.
    """
    schema = ", ".join([SCHEMAS[table_name], *extra_columns])
    folder = Folder(spark, path)
    if not folder.has(""):
        return empty_dataframe(spark, f"{schema}, {ORIGIN_SCHEMA}")
    parallelism = spark.sparkContext.defaultParallelism
    file_size = col("size_bytes")
    names_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_names, folder.uri), "name string"
    )
    files_df = names_df.repartition(parallelism, "name").mapInArrow(
        partial(_list_files, folder.uri), f"{ORIGIN_SCHEMA}, size_bytes long"
    )
    files_df = materialize(
        files_df.filter(
            (file_size > 0) & ~col("file").endswith(UPLOAD_IN_PROGRESS_SUFFIX)
        )
    )
    num_tasks = (
        int(
            files_df.agg(
                F.sum(file_size / BYTES_PER_TASK + 1 / FILES_PER_TASK)
            ).first()[0]
            or 0
        )
        + 1
    )

    ranges_df = files_df.withColumn(
        "start", explode(sequence(lit(0), file_size - 1, lit(bytes_per_range)))
    )
    fetch_lines = partial(_fetch_lines, folder.uri, bytes_per_range)
    lines_df = ranges_df.repartition(
        max(num_tasks, parallelism), "file", "start"
    ).mapInArrow(fetch_lines, f"{ORIGIN_SCHEMA}, lines array<binary>")
    lines_df = lines_df.select(*ORIGIN_COLUMNS, explode("lines").alias("line"))
    entry = from_json(
        col("line").cast("string"),
        schema,
        {"mode": "FAILFAST", "timestampNTZFormat": TIME_FORMAT},
    )
    return stored_copy(
        lines_df.select(inline(array(entry)), *ORIGIN_COLUMNS), table_name
    )


def _list_names(uri: str, _: RecordBatches) -> RecordBatches:
    for names in batched(Files(uri).names(), LISTING_BATCH_SIZE):
        yield pa.record_batch({"name": names})


def _list_files(uri: str, batches: RecordBatches) -> RecordBatches:
    """Yield file metadata for the given names, listing directories recursively."""
    folder = Files(uri)

    def get_file_metadata(file: str) -> dict:
        file_info = folder.find(file)
        mtime_us = file_info.mtime_ns // 10**6 * 1000
        return {
            "file": file,
            "file_version": f"{mtime_us}/{file_info.size}",
            "size_bytes": file_info.size,
        }

    names = (name for batch in batches for name in batch["name"].to_pylist())
    files = (
        file
        for name in names
        for file in ([name] if folder.find(name) else folder.below(name))
    )
    for rows in batched(map(get_file_metadata, files), LISTING_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(rows)


def _read_range_chunks(
    folder: Files, file: str, start: int, stop: int
) -> Iterator[bytes]:
    """Yield the lines that start within a byte range.

    Compressed files are not splittable, so their first range yields the whole file in chunks.
    """
    if not file.endswith(COMPRESSED_SUFFIXES):
        with io.BufferedReader(folder.open(file)) as stream:
            yield read_lines_in_range(stream, start, stop)[1]
    elif start == 0:
        with io.BufferedReader(
            folder.system.open_input_stream(folder.path(file))
        ) as stream:
            while lines := stream.readlines(BYTES_PER_RANGE):
                yield b"".join(lines)


def _fetch_lines(
    uri: str, bytes_per_range: int, ranges: RecordBatches
) -> RecordBatches:
    folder = Files(uri)
    for batch in ranges:
        origins = batch.select(ORIGIN_COLUMNS)
        for row_index, byte_range in enumerate(batch.to_pylist()):
            stop = min(byte_range["start"] + bytes_per_range, byte_range["size_bytes"])
            for chunk in _read_range_chunks(
                folder, byte_range["file"], byte_range["start"], stop
            ):
                lines = list(filter(bytes.strip, chunk.splitlines()))
                yield origins.slice(row_index, 1).append_column(
                    "lines", pa.array([lines], pa.list_(pa.binary()))
                )
