"""Executor-side file operations on landing directories."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo

from shipmatch.sources.files import Files
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RecordBatches = Iterator[pa.RecordBatch]
LISTING_SCHEMA = "source_file string, landed_at timestamp_ntz, size_bytes bigint"
LISTING_BATCH_SIZE = 10_000


def _to_listing_row(file_info: FileInfo) -> dict:
    landed_at = datetime(1970, 1, 1) + timedelta(
        microseconds=file_info.mtime_ns // 1000
    )
    return {
        "source_file": file_info.base_name,
        "landed_at": landed_at,
        "size_bytes": file_info.size,
    }


def is_file_unchanged(folder: Files, row: dict) -> bool:
    """Return whether a listed file still exists with the same modification time and size."""
    file_info = folder.find(row["source_file"])
    return bool(file_info) and _to_listing_row(file_info).items() <= row.items()


def list_files(uri: str, _: RecordBatches) -> RecordBatches:
    """Yield the name, modification time and size of each top-level file."""
    for file_infos in batched(Files(uri).top_level(), LISTING_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(
            [_to_listing_row(file_info) for file_info in file_infos]
        )


def list_tree(uri: str, _: RecordBatches) -> RecordBatches:
    """Recursively list non-hidden files in a ``file`` column, including the empty files that Spark's readers skip."""
    for names in batched(Files(uri).below(), LISTING_BATCH_SIZE):
        yield pa.record_batch({"file": names})


def move_files(uri: str, target_uri: str, listing: RecordBatches) -> RecordBatches:
    """Move files that are unchanged since the listing to their ``destination``, without overwriting existing files."""
    source, target = Files(uri), Files(target_uri)
    for batch in listing:
        moved_names = []
        for row in batch.to_pylist():
            name = row["source_file"]
            new_name = f"{row['destination']}/{name}"
            if is_file_unchanged(source, row) and not target.find(new_name):
                source.move(name, target, new_name)
                moved_names.append(name)
        yield pa.record_batch({"name": pa.array(moved_names, pa.string())})


def move_all(uri: str, target_uri: str, files: RecordBatches) -> RecordBatches:
    """Move each ``file`` that still exists to the same relative path under ``target_uri``."""
    source, target = Files(uri), Files(target_uri)
    for batch in files:
        for name in filter(source.find, batch["file"].to_pylist()):
            source.move(name, target, name)
        yield batch
