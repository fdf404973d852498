"""Helpers for reading tables as streams and processing all available data."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shipmatch.session import overridden
from shipmatch.sources.tables import SCHEMAS

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
BYTES_PER_BATCH = 64 * 2**30
# By default, a file stream ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files in the directory ``<data_dir>/<table_name>.parquet`` in size-limited micro-batches."""
    options = {
        "maxBytesPerTrigger": bytes_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, however late duplicates arrive. Rows with the same key must be identical.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so all duplicates of a row would go
    to one task. To limit that skew, each Arrow batch is first deduplicated on the map side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def catch_up(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, checkpointing under ``path``.

    The number of state partitions is fixed when a query first starts, and adaptive execution never adjusts it.
    It defaults to one per core unless the session sets the number of shuffle partitions.
    """
    spark = stream.sparkSession
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{path}/progress"
    )
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions}):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()
