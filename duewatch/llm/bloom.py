"""A blocked Bloom filter of 64-bit hashes, built with a single aggregation.

Each hash selects one block of eight 32-bit lanes and one bit per lane, so a probe reads a single
cache line (Putze, Sanders and Singler, 2007). The filter is capped at ``MAX_BLOCKS`` (a 32 MB
bitset), so it is always safe to broadcast. Exceeding its capacity only increases the false
positive rate.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

LANES = tuple(f"lane_{number}" for number in range(8))
LANE_INDEX_BITS = 5
BLOCK_SHIFT = len(LANES) * LANE_INDEX_BITS
MAX_BLOCKS = 2**20

# This load gives a false positive rate of about 1 in 30,000.
HASHES_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``n_blocks`` blocks, storing non-empty ones as ``block`` and ``LANES`` rows."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing the hash of every row."""
        n_blocks = min(max(ceil(df.count() / HASHES_PER_BLOCK), 1), max_blocks)
        lanes = (
            bit_or(mask).alias(lane) for lane, mask in _lane_masks(hash_col).items()
        )
        return cls(
            df.groupBy(_block_index(hash_col, n_blocks).alias("block")).agg(*lanes),
            n_blocks,
        )

    def screen(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter, without shuffling them."""
        block_matches = self.blocks["block"] == _block_index(hash_col, self.n_blocks)
        bits_set = (
            self.blocks[lane].bitwiseAND(mask) != 0
            for lane, mask in _lane_masks(hash_col).items()
        )
        return df.join(
            broadcast(self.blocks), reduce(and_, bits_set, block_matches), "left_semi"
        )


def _block_index(hash_col: Column, n_blocks: int) -> Column:
    return shiftrightunsigned(hash_col, BLOCK_SHIFT) % n_blocks


def _lane_masks(hash_col: Column) -> dict[str, Column]:
    def bit_mask(lane_idx: int) -> Column:
        bit_idx = shiftright(hash_col, lane_idx * LANE_INDEX_BITS).bitwiseAND(
            2**LANE_INDEX_BITS - 1
        )
        return call_function("shiftleft", lit(1), bit_idx.cast("int"))

    return {lane: bit_mask(lane_idx) for lane_idx, lane in enumerate(LANES)}
