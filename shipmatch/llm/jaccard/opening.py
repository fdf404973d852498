"""Candidate verification: prune queries by their overlap with a block's token union, then compare the rest exactly."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from shipmatch.llm.arrays import parent_row_indices
from shipmatch.llm.jaccard.groups import SetBlock, read_pieces
from shipmatch.operators.components import LINKS_SCHEMA, build_spanning_stars
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 128


class _CandidateMembers:
    """The members of a block with enough shared tokens to match a set of at least ``min_other_size`` tokens."""

    def __init__(
        self,
        block: SetBlock,
        shared_indices: np.ndarray,
        min_other_size: int,
        percent: int,
    ):
        token_columns = np.full(len(block.token_union), -1)
        token_columns[shared_indices] = np.arange(len(shared_indices))
        rows = parent_row_indices(block.sizes)
        columns = token_columns[block.members]
        max_overlap = np.bincount(rows[columns >= 0], minlength=len(block.sizes))
        is_candidate = 100 * max_overlap >= percent * (
            block.sizes + np.maximum(min_other_size - max_overlap, 0)
        )
        entry_mask = (columns >= 0) & is_candidate[rows]
        self.doc_ids = block.doc_ids[is_candidate]
        self.sizes = block.sizes[is_candidate]
        self._rows = (np.cumsum(is_candidate) - 1)[rows[entry_mask]]
        self._columns = columns[entry_mask]

    def incidence(self, offset: int, count: int) -> np.ndarray:
        """Return the member-token incidence matrix for ``count`` shared tokens starting at ``offset``."""
        matrix = np.zeros((len(self.sizes), count), np.float32)
        in_range = (offset <= self._columns) & (self._columns < offset + count)
        matrix[self._rows[in_range], self._columns[in_range] - offset] = 1
        return matrix


@dataclass(frozen=True)
class BlockMatcher:
    """Finds edges from a ``node`` to a smaller ``parent`` with a Jaccard similarity of at least ``percent`` percent.

    With ``every_link``, all edges are returned with their ``n_shared`` and ``n_union``. Otherwise the edges of each
    block pair are immediately reduced to a spanning forest that connects the same documents.
    """

    percent: int
    every_link: bool = False

    def inside(self, blocks: DataFrame) -> DataFrame:
        """Return the edges within each block whose members are not already known to be connected."""
        unresolved_blocks = blocks.filter(
            col("place.root").isNull() & (size("piece.doc_ids") > 1)
        )
        return self._opened(unresolved_blocks.select(col("piece").alias("queries")))

    def between(self, blocks: DataFrame, comparisons: DataFrame) -> DataFrame:
        """Return the edges between each query block (``visitor``) and target block (``place``) in ``comparisons``."""
        query_blocks = blocks.select(
            col("place").alias("visitor"), col("piece").alias("queries")
        )
        return self._opened(
            comparisons.join(query_blocks, "visitor")
            .join(blocks, "place")
            .select("queries", "piece")
        )

    def _opened(self, df: DataFrame) -> DataFrame:
        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edge_batches = chain.from_iterable(
                    map(self._links, *map(read_pieces, batch.columns))
                )
                yield from map(
                    pa.concat_batches,
                    batched(filter(None, edge_batches), 1 if self.every_link else 256),
                )

        return df.mapInArrow(
            match_batches,
            (
                f"{LINKS_SCHEMA}, n_shared bigint, n_union bigint"
                if self.every_link
                else LINKS_SCHEMA
            ),
        )

    def _links(
        self, queries: SetBlock, block: SetBlock | None = None
    ) -> Iterator[pa.RecordBatch]:
        if block is None:
            block = queries
            query_indices = block_indices = np.flatnonzero(
                np.bincount(queries.members) > 1
            )
        else:
            _, query_indices, block_indices = np.intersect1d(
                queries.token_union, block.token_union, True, True
            )
        # A query's overlap with the block's token union is an upper bound on its overlap with any member.
        left = _CandidateMembers(
            queries, query_indices, block.sizes.min(), self.percent
        )
        if not len(left.sizes):
            return
        right = _CandidateMembers(block, block_indices, left.sizes.min(), self.percent)
        overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int32)
        for offset in range(0, len(block_indices), TOKEN_BATCH_SIZE):
            count = min(TOKEN_BATCH_SIZE, len(block_indices) - offset)
            overlaps += (
                left.incidence(offset, count) @ right.incidence(offset, count).T
            ).astype(np.int32)

        is_distinct = np.greater if block is queries else np.not_equal
        for query_slice in (
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(overlaps), QUERY_BATCH_SIZE)
        ):
            union_sizes = (
                np.add.outer(left.sizes[query_slice], right.sizes)
                - overlaps[query_slice]
            )
            is_similar = (
                np.int64(100) * overlaps[query_slice] >= self.percent * union_sizes
            )
            matches = np.nonzero(
                is_similar & is_distinct.outer(left.doc_ids[query_slice], right.doc_ids)
            )
            endpoints = left.doc_ids[query_slice][matches[0]], right.doc_ids[matches[1]]
            if self.every_link:
                columns = [
                    np.maximum(*endpoints),
                    np.minimum(*endpoints),
                    overlaps[query_slice][matches].astype(np.int64),
                    union_sizes[matches],
                ]
                yield pa.record_batch(
                    columns, ["node", "parent", "n_shared", "n_union"]
                )
            else:
                yield build_spanning_stars(*endpoints)
