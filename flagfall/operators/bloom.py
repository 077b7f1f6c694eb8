"""Bloom filters stored as DataFrames, so that neither building nor probing has a size limit.

A filter is split into blocks of eight 64-bit words. A key hashes to one block and sets one bit
in each of its words, so a probe is an equi-join on the block number.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from flagfall.functions.columns import all_of

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_bloom_filter(
    keys_df: DataFrame, capacity: int, bits_per_key: int = 20
) -> DataFrame:
    """Build a Bloom filter sized for `capacity` distinct keys. All columns form the key.

    At 20 bits per key the false positive rate is about 3 in 10,000.
    """
    num_blocks = max(1, math.ceil(capacity * bits_per_key / _BLOCK_BITS))
    return _build_blocks(keys_df, num_blocks).withColumn(
        "_blocks", lit(num_blocks).cast("bigint")
    )


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is false only where the key is definitely not in the filter.

    Pass one row per key to avoid skew: distinct keys are distributed evenly over the blocks.
    """
    (num_blocks,) = bloom_filter.select("_blocks").first() or (1,)
    return _probe(df, key_cols, bloom_filter, num_blocks).withColumnRenamed(
        "_may_match", output_col
    )


def _probe(
    df: DataFrame, key_cols: Sequence[str], bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bit_masks())
    )
    joined_df = _add_hash_columns(df, key_cols, num_blocks).join(
        bloom_filter, "_block", "left"
    )
    return joined_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias("_may_match")
    )


def _build_blocks(keys_df: DataFrame, num_blocks: int) -> DataFrame:
    word_aggs = [
        bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bit_masks())
    ]
    return (
        _add_hash_columns(keys_df, keys_df.columns, num_blocks)
        .groupBy("_block")
        .agg(*word_aggs)
    )


def _add_hash_columns(
    df: DataFrame, key_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    return df.withColumns(
        {
            "_block": pmod(xxhash64(*key_cols), num_blocks),
            "_bits": xxhash64(lit("bits"), *key_cols),
        }
    )


def _bit_masks() -> list[Column]:
    """Return a single-bit mask for each word, selected by six bits of the key's hash."""
    positions = (
        f"int(shiftright(_bits, {6 * i}) & 63)" for i in range(len(_WORD_COLUMNS))
    )
    return [expr(f"shiftleft(1L, {position})") for position in positions]
