"""Exact running totals and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, spark_partition_id

from shelfline.scratch import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add an inclusive running total, ``<value_col>_so_far``, and the group ``<value_col>_total``.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition
    computes its own running total, offset by the sum of the preceding partitions. Keys must not be
    null, and ``order_col`` must be unique within a group.
    """
    # Range bounds are sampled, so materialize to give both passes the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(group_window.orderBy("_slice")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias(f"{value_col}_total"),
        )
    )
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(order_col)
    )
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumn(f"{value_col}_so_far", col("_before") + local_running_total)
        .drop("_slice", "_before")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's lower median (ascending position ceil(n / 2)) as ``output_col``."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    cumulative_counts = with_running_total(counts, keys, value_col, "n")
    median_rank = shiftright(col("n_total") + 1, 1)
    is_median = (col("n_so_far") - col("n") < median_rank) & (
        median_rank <= col("n_so_far")
    )
    return cumulative_counts.where(is_median).select(
        *keys, col(value_col).alias(output_col)
    )
