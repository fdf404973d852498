"""A blocked Bloom filter stored as a table of 64-bit words, so it does not have to fit on one machine.

All bits for a key are in the same word, so a membership test is a single equi-join. At three keys per word,
the bit array uses under three bytes per key and the false positive rate is about 0.2%.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize

BLOOM_FILTER_SCHEMA = "word bigint, bits bigint, word_count bigint"
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def _word_index(key_hash: Column, word_count: int) -> Column:
    return pmod(key_hash, lit(word_count))


def _bit_mask(key_hash: Column) -> Column:
    """Return a key's bit mask. Each bit position comes from a different six bits of a secondary hash."""
    one = lit(1).cast("long")
    secondary_hash = xxhash64(key_hash)
    bit_positions = (
        shiftright(secondary_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over ``keys``, sized by their approximate distinct count."""
    hashes = materialize(df.select(xxhash64(*keys).alias("hash")))
    word_count = (
        hashes.agg(approx_count_distinct("hash")).first()[0] // KEYS_PER_WORD + 1
    )
    hashes_by_word = hashes.groupBy(_word_index(col("hash"), word_count).alias("word"))
    return hashes_by_word.agg(
        bit_or(_bit_mask(col("hash"))).alias("bits"),
        lit(word_count).cast("long").alias("word_count"),
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys may be in the Bloom filter. False positives are possible; false negatives are not."""
    first_row = bloom_filter.select("word_count").first()
    key_hash = xxhash64(*keys)
    probes = df.withColumns(
        {
            "word": _word_index(key_hash, first_row[0] if first_row else 1),
            "needed": _bit_mask(key_hash),
        }
    )
    joined = lookup(probes, bloom_filter.select("word", "bits"), ["word"], "inner")
    return joined.filter(col("bits").bitwiseAND(col("needed")) == col("needed")).select(
        *df.columns
    )
