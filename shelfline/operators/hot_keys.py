"""Joins and group aggregations that handle data skew caused by hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfline.frames import get_shuffle_partitions
from shelfline.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.shelfline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_MIN_SALTS = 64
_BYTES_PER_FIELD = 16


def compute_salt(rows: DataFrame, spread_by: Column | None = None) -> Column:
    """Return a salt column with at least as many buckets as there are shuffle partitions.

    ``spread_by`` should vary within a group. If omitted, the input partition ID is used, which
    also distributes exact duplicates.
    """
    salt_source = spark_partition_id() if spread_by is None else xxhash64(spread_by)
    return pmod(salt_source, lit(max(_MIN_SALTS, get_shuffle_partitions(rows))))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, using salting to avoid skew.

    Each keyword maps an output column to ``(agg_func, value)``. Aggregation runs in two stages, so
    the function must be able to merge its own partial results: ``F.min``, ``F.max`` or ``F.sum``.
    Keys must not be null. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", compute_salt(rows, spread_by))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` plus a salt, distributing each key's rows across tasks.

    Lookup rows are replicated only for the salts their key occurs with, so rare keys do not fan
    out. The salted rows are materialized first so that both passes see the same salts.
    """
    salted = materialize(rows.withColumn("_salt", compute_salt(rows, spread_by)))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with one row per key and a size estimated at write time."""

    entries: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def store(cls, entries: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize ``entries`` and estimate their size in bytes in the same pass."""
        row_text = struct("*").cast("string")
        row_bytes = octet_length(row_text) + _BYTES_PER_FIELD * len(entries.columns)
        observation = Observation()
        materialized = materialize(
            entries.observe(observation, F.sum(row_bytes).alias("n_bytes"))
        )
        return cls(materialized, keys, observation.get["n_bytes"] or 0)

    def where(self, condition: Column) -> Self:
        """Return a filtered lookup table. The original size estimate is kept as an upper bound."""
        return replace(self, entries=self.entries.where(condition))

    def attach_to(
        self, rows: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join to ``rows``, using a broadcast join if within the size limit, else a salted join."""
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        if self.n_bytes <= int(limit):
            return rows.join(broadcast(self.entries), list(self.keys), how)
        return salted_join(rows, self.entries, self.keys, how)
