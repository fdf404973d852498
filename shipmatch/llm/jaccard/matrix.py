"""Candidate group pairs, found by prefix filtering on a sparse token-group matrix.

Joining on every token would pair all groups that share a common passage. With tokens ordered by ascending
frequency, two matching sets must share a token in their prefixes (Xiao et al., 2008), so only those are joined.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    stack,
    struct,
)

from shipmatch.llm.arrays import parent_row_indices, concat_ranges
from shipmatch.llm.jaccard.groups import SetBlock, read_pieces
from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

PREFIX_TOKEN_SCHEMA = (
    "group bigint, token bigint, probes boolean, smallest bigint, largest bigint"
)


def _block_prefix_tokens(
    block: SetBlock, tokens_by_frequency: np.ndarray, percent: int
) -> dict:
    """Return the members' prefix tokens. ``probes`` flags the shorter prefix used to match sets at least as large."""
    # Tokens unique to this block sort first and count toward each member's prefix length.
    token_ranks = np.zeros(len(block.token_union), np.int64)
    token_ranks[np.searchsorted(block.token_union, tokens_by_frequency)] = np.arange(
        1, len(tokens_by_frequency) + 1
    )
    rows = parent_row_indices(block.sizes)
    ranks = np.sort(rows << 32 | token_ranks[block.members]) & 0xFFFFFFFF
    sizes = block.sizes[rows]
    max_overlap = sizes - concat_ranges(np.zeros_like(block.sizes), block.sizes)
    prefix_ranks = np.unique(
        ranks[(ranks > 0) & (100 * max_overlap >= percent * sizes)]
    )
    return {
        "token": tokens_by_frequency[prefix_ranks - 1],
        "probes": np.isin(
            prefix_ranks, ranks[(100 + percent) * max_overlap >= 2 * percent * sizes]
        ),
        "smallest": np.full(len(prefix_ranks), block.sizes.min()),
        "largest": np.full(len(prefix_ranks), block.sizes.max()),
    }


def _iter_prefix_tokens(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, block, shared_tokens in zip(
            batch["group"], read_pieces(batch["piece"]), batch["rarest_first"]
        ):
            columns = _block_prefix_tokens(
                block, shared_tokens.values.to_numpy(), percent
            )
            if count := len(columns["token"]):
                yield pa.record_batch({"group": pa.repeat(group, count), **columns})


def find_candidate_group_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Return the (``group``, ``other``) pairs, in both orders, that may have a match across two different blocks."""
    block_tokens = blocks.select("place", explode("piece.token_union").alias("token"))
    shared_tokens = lookup(
        block_tokens,
        block_tokens.groupBy("token").count().filter("count > 1"),
        ["token"],
        "inner",
    )
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))[
        "token"
    ].alias("rarest_first")
    prefix_tokens = materialize(
        blocks.join(shared_tokens.groupBy("place").agg(tokens_by_frequency), "place")
        .select("place.group", "piece", "rarest_first")
        .mapInArrow(partial(_iter_prefix_tokens, percent), PREFIX_TOKEN_SCHEMA)
        .groupBy("token", "group")
        .agg(
            F.max("probes").alias("probes"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
        )
    )
    return (
        prefix_tokens.filter("probes")
        .alias("query")
        .join(prefix_tokens.alias("member"), "token")
        .filter(col("query.smallest") <= col("member.largest"))
        .filter(percent * col("member.smallest") <= 100 * col("query.largest"))
        .select(
            stack(
                lit(2), "query.group", "member.group", "member.group", "query.group"
            ).alias("group", "other")
        )
        .distinct()
    )
