"""Fixity (integrity) audits of web archives using Merkle trees.

Each archive file has one tree. The leaves are the stored records, higher levels cover progressively wider offset
ranges, and the root covers the whole file. Nodes are keyed by byte offset rather than record number, so losing a
record to corruption does not shift the others. Comparison starts at the roots and descends only into branches that
differ, so auditing intact replicas reads one row per file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shipmatch.llm.corpus import broadcast_if_small
from shipmatch.llm.warc import (
    Extent,
    extract_page_identity,
    scan_archives,
    split_message,
)
from shipmatch.scratch import materialize, new_scratch_path
from shipmatch.sources.folders import Folder
from shipmatch.workers import register_pickle_by_value, run_concurrently

register_pickle_by_value(__name__)

# A leaf's position is its byte offset. A parent's position is its child's shifted right by this many bits,
# so successive levels cover 64 kB, 8 MB and the whole file.
LEVEL_BITS = (16, 7, 40)
NODE_SCHEMA = "file string, position bigint, digest binary"
LEAF_SCHEMA = "file string, offset bigint, length bigint, digest binary, readable boolean, page_id bigint, url string"


def _build_leaf(extent: Extent) -> dict:
    headers, _ = split_message(extent.record or b"")
    return {
        "digest": extent.sha256,
        "readable": extent.record is not None,
    } | extract_page_identity(headers)


def _parent_position(level: int) -> Column:
    return shiftright("position", LEVEL_BITS[level])


class MerkleTrees:
    """The Merkle trees of one replica's files, stored as one Parquet table per level. Level 0 holds the leaves."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def build(self, archive_path: str) -> None:
        """Scan each archive once and write the trees to this instance's path, which must be a new directory."""
        Folder(self._spark, self._path).create()
        scan_archives(
            self._spark, archive_path, _build_leaf, LEAF_SCHEMA
        ).write.parquet(f"{self._path}/level-0")
        for level in range(len(LEVEL_BITS)):
            children = sort_array(collect_list(struct("position", "digest")))
            serialized_children = transform(
                children,
                lambda child: concat_ws(":", child["position"], F.hex(child["digest"])),
            )
            digest = unhex(
                sha2(
                    concat_ws(",", lit(f"level {level + 1}"), serialized_children), 256
                )
            )
            parents_df = (
                self.nodes(level)
                .groupBy("file", _parent_position(level).alias("position"))
                .agg(digest.alias("digest"))
            )
            parents_df.write.parquet(f"{self._path}/level-{level + 1}")

    def leaves(self) -> DataFrame:
        return self._spark.read.schema(LEAF_SCHEMA).parquet(f"{self._path}/level-0")

    def nodes(self, level: int) -> DataFrame:
        if level == 0:
            return self.leaves().withColumnRenamed("offset", "position")
        return self._spark.read.schema(NODE_SCHEMA).parquet(
            f"{self._path}/level-{level}"
        )

    def roots(self) -> DataFrame:
        return self.nodes(len(LEVEL_BITS))


def _diff_nodes(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the nodes of one level that are missing from either side or have mismatched digests."""
    expected_df, actual_df = (
        nodes_df.select("file", "position", struct("*").alias(side))
        for side, nodes_df in (("expected", expected_df), ("found", actual_df))
    )
    return expected_df.join(actual_df, ["file", "position"], "full").filter(
        "NOT expected.digest <=> found.digest"
    )


def find_corrupt_ranges(master: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return the byte ranges where the replica differs from the master, each with its page and a ``status``.

    - ``altered``: the record decompresses, but its bytes differ.
    - ``unreadable``: the record no longer decompresses.
    - ``missing``: nothing starts at the offset, because the file is truncated or absent or earlier corruption spans it.
    - ``unexpected``: the bytes exist only in the replica.

    Inserting or deleting bytes shifts all subsequent records, so those are reported too.
    """
    diff_df = _diff_nodes(master.roots(), replica.roots())
    for level in reversed(range(len(LEVEL_BITS))):
        mismatched_parents_df = materialize(
            diff_df.select("file", col("position").alias("parent"))
        )
        parent_keys_df = (
            mismatched_parents_df.limit(0)
            if mismatched_parents_df.isEmpty()
            else broadcast_if_small(mismatched_parents_df)
        )
        child_dfs = (
            trees.nodes(level).withColumn("parent", _parent_position(level))
            for trees in (master, replica)
        )
        diff_df = _diff_nodes(
            *(
                nodes_df.join(parent_keys_df, ["file", "parent"], "left_semi")
                for nodes_df in child_dfs
            )
        )

    status = (
        when(col("expected").isNull(), "unexpected")
        .when(col("found").isNull(), "missing")
        .when(col("found.readable"), "altered")
        .otherwise("unreadable")
    )
    corrupt_df = diff_df.select(
        coalesce("expected", "found").alias("leaf"), status.alias("status")
    )
    offset = col("leaf.position").alias("offset")
    return corrupt_df.select(
        "leaf.file", offset, "leaf.length", "leaf.page_id", "leaf.url", "status"
    )


def audit_replica(
    spark: SparkSession,
    master_path: str,
    replica_path: str,
    output_path: str | None = None,
) -> DataFrame:
    """Build the master and replica trees under ``output_path``, and return one row per record or unexpected range.

    A record's ``status`` comes from ``find_corrupt_ranges``, or is ``intact``. Bytes that are also unreadable in the
    master are reported as ``unreadable``. Duplicate pages are separate records. Two empty directories produce no rows.
    """
    output_path = output_path or new_scratch_path(spark, "fixity")
    master = MerkleTrees(spark, f"{output_path}/master")
    replica = MerkleTrees(spark, f"{output_path}/replica")
    run_concurrently(
        spark, lambda: master.build(master_path), lambda: replica.build(replica_path)
    )
    corrupt_df = materialize(find_corrupt_ranges(master, replica))
    unchanged_df = master.leaves().join(
        broadcast_if_small(corrupt_df.select("file", "offset")),
        ["file", "offset"],
        "left_anti",
    )
    status = when(col("readable"), "intact").otherwise("unreadable")
    return (
        unchanged_df.withColumn("status", status)
        .select(corrupt_df.columns)
        .unionByName(corrupt_df)
    )
