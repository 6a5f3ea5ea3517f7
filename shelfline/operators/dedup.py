"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfline.operators.hot_keys import LookupTable

# Keys with more rows than this are treated as hot keys and split across tasks.
HOT_KEY_ROWS = 250_000


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in {*keys, *order_by})]


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest row per key by ``order_by``, breaking ties on the other columns in order.

    Nulls sort lowest, NaN sorts highest, and null keys form one group. Partial aggregation leaves
    one row per key in each task before the shuffle, so hot keys do not cause skew. List the most
    selective key first, since the rows are sorted on it.
    """
    sort_cols = _get_sort_columns(df, keys, order_by)
    if not sort_cols:
        return df.distinct()
    top_rows = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_greatest"))
    return top_rows.select(
        [name if name in keys else f"_greatest.{name}" for name in df.columns]
    )


def flag_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and add ``flag_col``, which is true for exactly one top-ranked row per key.

    Ranking uses a window partitioned by key, which takes one shuffle. That would send all rows of
    a hot key to one task, so hot keys are detected first, reading only the key columns. Their rows
    are ranked within each input partition, and only the top rows are ranked across partitions.
    """
    sort_order = [desc_nulls_last(column) for column in order_by]

    def is_top_row(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order))
            == 1
        )

    hashed = df.withColumn("_key", xxhash64(*keys))
    key_counts = hashed.groupBy("_key").agg(count("*").alias("_n_rows"))
    hot_keys = LookupTable.store(
        key_counts.where(col("_n_rows") > HOT_KEY_ROWS), ["_key"]
    )
    if not hot_keys.n_bytes:
        return df.withColumn(flag_col, is_top_row(*keys))
    with_counts = hot_keys.attach_to(hashed, "left")
    regular_rows = with_counts.where("_n_rows IS NULL").withColumn(
        flag_col, is_top_row(*keys)
    )
    hot_key_rows = (
        with_counts.where("_n_rows IS NOT NULL")
        .withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(~is_top_row(*keys, "_heat"), col("_heat")))
        .withColumn(flag_col, is_top_row(*keys, "_heat") & col("_heat").isNull())
    )
    return regular_rows.select(*df.columns, flag_col).union(
        hot_key_rows.select(*df.columns, flag_col)
    )
