"""A blocked Bloom filter for 64-bit hashes, built with Spark and probed in tasks with NumPy.

All bits for a hash are in one 64-bit block, so a probe needs a single memory read.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_BLOCKS = 2**22

# Offsets of the 6-bit hash fields that select bits within a block. The low bits select the block.
_HASH_SHIFTS = (40, 46, 52, 58)


def build_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a materialized hash column.

    The size is capped at 32 MiB, after which more rows raise the false positive rate.
    """
    n_blocks = min(2 ** (4 * rows.count()).bit_length(), MAX_BLOCKS)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(`{column}`, {shift}) & 63))"
        for shift in _HASH_SHIFTS
    ]
    nonempty_blocks = (
        rows.groupBy(col(column).bitwiseAND(n_blocks - 1).alias("block"))
        .agg(bit_or(expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, dtype=np.int64)
    blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are rare; false negatives cannot occur."""
    blocks = bloom_filter[hashes & (len(bloom_filter) - 1)]
    bits = (blocks >> (hashes >> shift & 63) for shift in _HASH_SHIFTS)
    return (reduce(np.bitwise_and, bits) & 1).astype(bool)
