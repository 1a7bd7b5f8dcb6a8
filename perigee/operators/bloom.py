"""A blocked Bloom filter stored as a DataFrame, so that it scales beyond a single machine.

Each key sets a few bits within one 64-bit block (Putze, Sanders and Singler, 2007). Building the
filter is then a `bit_or` per block, and probing it is a join on the block number.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from perigee.functions.names import quoted

# 16 bits per key, 6 of them set: a false positive rate of about 0.4%.
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on `keys` as rows of `block` and `bits`, plus the number of `blocks`."""
    distinct_count = df.agg(
        approx_count_distinct(xxhash64(*map(quoted, keys)))
    ).first()[0]
    num_blocks = max(1, math.ceil(distinct_count / _KEYS_PER_BLOCK))
    return (
        df.groupBy(_block(keys, num_blocks).alias("block"))
        .agg(bit_or(_bit_mask(keys)).alias("bits"))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`: false if the row's key is definitely not in the filter, otherwise true.

    The keys must have the order and types that the filter was built with.
    """
    size_row = bloom.select("blocks").first()
    probe_df = df.withColumn("_block", _block(keys, size_row.blocks if size_row else 1))
    blocks = bloom.select(col("block").alias("_block"), col("bits").alias("_bits"))
    mask = _bit_mask(keys)
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        probe_df.join(blocks, "_block", "left")
        .withColumn(output_col, might_contain)
        .drop("_block", "_bits")
    )


def _block(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*map(quoted, keys)), lit(num_blocks))


def _bit_mask(keys: Sequence[str]) -> Column:
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))}, 'bits')"
    positions = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
