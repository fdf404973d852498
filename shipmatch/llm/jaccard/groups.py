"""Partition similar token sets into groups and store them with their token union.

Groups can be arbitrarily large, so each is stored as *blocks* of bounded size, held in the ``piece`` column. A block's
key, ``place``, is a struct of ``group``, ``root`` and ``number``. ``root`` is null unless all members are known to be
in that root's connected component.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shipmatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    byte_lengths,
    from_binary_array,
)
from shipmatch.llm.corpus import expand_struct
from shipmatch.operators.joins import lookup
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SETS_PER_BLOCK = 1024
# Token budget per set. Blocks of larger sets hold fewer members.
TOKENS_PER_SET = 512
BLOCK_SCHEMA = "doc_ids array<bigint>, sizes array<bigint>, token_union array<bigint>, members binary"


class SetBlock(NamedTuple):
    """A block of dictionary-encoded token sets.

    ``members`` holds the concatenated sets as indices into the sorted ``token_union``; ``sizes`` holds their lengths.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    token_union: np.ndarray
    members: np.ndarray


def read_pieces(column: pa.StructArray) -> Iterator[SetBlock]:
    """Yield a ``SetBlock`` for each row of an Arrow struct column."""
    for *list_fields, members in zip(*column.flatten()):
        yield SetBlock(
            *(field.values.to_numpy() for field in list_fields),
            np.frombuffer(members.as_buffer(), np.int32)
        )


def assign_groups(profiles_df: DataFrame) -> DataFrame:
    """Assign each set to the ``group`` of its most frequent band, so that near-duplicates fall into few groups."""
    candidates_df = profiles_df.withColumn("group", explode("bands"))
    with_counts_df = lookup(
        candidates_df, candidates_df.groupBy("group").count(), ["group"]
    )
    most_frequent_band = F.max(struct("count", "group"))["group"]
    return with_counts_df.groupBy("doc_id", "text_key", "n_shingles").agg(
        most_frequent_band.alias("group")
    )


def assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition the members of each ``group`` and ``root`` into as many blocks as needed, keyed by ``place``."""
    n_blocks = ceil(
        greatest(count("*"), F.sum("n_shingles") / TOKENS_PER_SET) / sets_per_block
    )
    with_counts_df = lookup(
        members,
        members.groupBy("group", "root").agg(n_blocks.alias("n_pieces")),
        ["group", "root"],
    )
    block_number = pmod(xxhash64(*members.columns), "n_pieces").alias("number")
    return with_counts_df.withColumn("place", struct("group", "root", block_number))


def _pack_members(members: pa.Array) -> pa.Array:
    doc_ids, token_sets = members.flatten().flatten()
    member_offsets = lengths_to_offsets(members.value_lengths().to_numpy())
    sizes = byte_lengths(token_sets).astype(np.int64) // 8
    token_offsets = lengths_to_offsets(sizes)[member_offsets]
    tokens_by_block = np.split(
        from_binary_array(token_sets, np.int64), token_offsets[1:-1]
    )
    unions, token_indices = zip(
        *(
            np.unique(block_tokens, return_inverse=True)
            for block_tokens in tokens_by_block
        )
    )
    columns = {
        "doc_ids": to_list_array(member_offsets, doc_ids),
        "sizes": to_list_array(member_offsets, sizes),
        "token_union": to_list_array(
            lengths_to_offsets([len(union) for union in unions]), np.concatenate(unions)
        ),
        "members": to_binary_array(
            token_offsets, np.concatenate(token_indices).astype(np.int32)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def pack_blocks(sets_df: DataFrame) -> DataFrame:
    """Pack sets (``place``, ``doc_id``, ``tokens``) into one row per ``place``, with the block in ``piece``."""
    grouped_df = sets_df.groupBy("place").agg(
        collect_list(struct("doc_id", "tokens")).alias("sets")
    )
    return expand_struct(
        grouped_df,
        struct(arrow_udf(_pack_members, BLOCK_SCHEMA)("sets").alias("piece")),
    ).drop("sets")


def explode_block_members(blocks_df: DataFrame) -> DataFrame:
    """Return one row per set, without tokens, with its ``group``, block key (``old_place``) and ``position``."""
    members = posexplode(arrays_zip("piece.doc_ids", "piece.sizes")).alias(
        "position", "member"
    )
    exploded_df = blocks_df.select(
        "place.group", col("place").alias("old_place"), members
    )
    return exploded_df.withColumns(
        {"doc_id": col("member.doc_ids"), "n_shingles": col("member.sizes")}
    ).drop("member")


def _unpack_token_sets(column: pa.Array) -> pa.Array:
    sets_by_block = [
        to_binary_array(
            lengths_to_offsets(block.sizes), block.token_union[block.members]
        )
        for block in read_pieces(column)
    ]
    return to_list_array(
        lengths_to_offsets([len(block_sets) for block_sets in sets_by_block]),
        pa.concat_arrays(sets_by_block),
    )


def repack_blocks(blocks_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Repack sets into new blocks, given the rows of ``explode_block_members`` with a new ``place`` for each."""
    new_block_keys = sort_array(collect_list(struct("position", "place")))[
        "place"
    ].alias("place")
    reassigned_df = blocks_df.withColumnRenamed("place", "old_place").join(
        assignments_df.groupBy("old_place").agg(new_block_keys), "old_place"
    )
    tokens = arrow_udf(_unpack_token_sets, "array<binary>")("piece").alias("tokens")
    unpacked_df = reassigned_df.select(
        "place", col("piece.doc_ids").alias("doc_id"), tokens
    )
    return pack_blocks(unpacked_df.select(inline(arrays_zip(*unpacked_df.columns))))
