"""Tiled pairwise comparison within arbitrarily large groups, without materialising the pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfline.operators.hot_keys import LookupTable


def group_into_tiles(
    df: DataFrame, keys: Sequence[str], hash_column: str, block_size: int
) -> GroupedData:
    """Group rows into bounded-size tiles so that any two rows with the same ``keys`` share a tile.

    Groups with more than ``block_size`` rows are hash-partitioned on ``hash_column`` into blocks of
    roughly that size. Each block and each pair of blocks forms a tile. Adds the row's ``block`` and
    the tile's ``low_block`` and ``high_block`` as columns. ``df`` is scanned twice.
    """
    block_counts = df.groupBy(*keys).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    large_groups = LookupTable.store(block_counts.where(col("n_blocks") > 1), keys)
    n_blocks = coalesce("n_blocks", lit(1))
    return (
        large_groups.attach_to(df, "left")
        .withColumn("block", pmod(xxhash64(hash_column), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            *df.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
        .groupBy(*keys, "low_block", "high_block")
    )


class UnionFind:
    """Union-find over the rows of one tile, which reduces any number of edges to one per row."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
