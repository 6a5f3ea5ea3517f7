"""Derive a price range for each category by iterative sigma clipping until no outliers remain.

Clipping only removes prices from the tails, so two bounds describe a category's remaining prices.
Each iteration reads materialized counts per distinct price and skips categories that converged.
"""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.snapshots import daily_rows
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

NUM_STDDEVS = 3

# If nine of ten prices are equal, the tenth is exactly three standard deviations from the mean.
# This tolerance prevents floating-point error from clipping it.
_ROUNDING_MARGIN = 1 + 1e-11
# The variance is accurate to 12 digits if the mean shifts by at most this many standard deviations.
_MAX_SHIFT = 30


def _sigma_clip_once(
    price_counts: DataFrame, state: LookupTable, n_stddevs: float
) -> DataFrame:
    """Recompute statistics within each unconverged category's bounds, then tighten the bounds."""
    n, log_price = col("n"), col("log_price")
    # Center on the previous mean to avoid catastrophic cancellation in the variance of similar
    # prices. If that mean is far from the remaining prices, this iteration only recenters.
    offset = log_price - col("mean")
    mean_shift = F.sum(n * offset) / F.sum(n)
    variance = greatest(
        F.sum(n * offset * offset) / F.sum(n) - mean_shift * mean_shift, lit(0.0)
    )
    stats = (
        state.where(~col("is_settled"))
        .attach_to(price_counts)
        .where(log_price.between(col("low"), col("high")))
        .groupBy("category", "n_all")
        .agg(
            F.sum(n).alias("n_kept"),
            F.min("price").alias("least_price"),
            F.max("price").alias("greatest_price"),
            (first("mean") + mean_shift).alias("mean"),
            (n_stddevs * sqrt(variance)).alias("reach"),
            (F.abs(mean_shift) <= _MAX_SHIFT * sqrt(variance)).alias("is_precise"),
        )
    )
    log_min = log("least_price")
    log_max = log("greatest_price")
    low = col("mean") - col("reach") * _ROUNDING_MARGIN
    high = col("mean") + col("reach") * _ROUNDING_MARGIN
    is_precise = col("is_precise")
    return stats.withColumns(
        {
            "low": greatest(when(is_precise, low), log_min),
            "high": least(when(is_precise, high), log_max),
            "is_settled": (log_min == log_max)
            | (is_precise & (low <= log_min) & (log_max <= high)),
        }
    )


def compute_sigma_clipped_ranges(
    products: DataFrame, n_stddevs: float = NUM_STDDEVS
) -> DataFrame:
    """Compute price limits for each category after clipping outliers.

    The limits are ``n_stddevs`` standard deviations on either side of the mean log price.
    """
    price_counts = materialize(
        daily_rows(products, "category", "price")
        .where("price > 0")
        .groupBy("category", "price")
        .agg(count("*").alias("n"))
    ).withColumn("log_price", log("price"))
    initial_state = price_counts.groupBy("category").agg(
        F.sum("n").alias("n_all"),
        (F.sum(col("n") * col("log_price")) / F.sum("n")).alias("mean"),
        lit(-math.inf).alias("low"),
        lit(math.inf).alias("high"),
        lit(False).alias("is_settled"),
    )
    state = LookupTable.store(initial_state, ["category"])
    while True:
        converged = state.entries.where("is_settled")
        next_state = _sigma_clip_once(price_counts, state, n_stddevs).unionByName(
            converged, True
        )
        observation = Observation()
        next_state = next_state.observe(
            observation, count_if(~col("is_settled")).alias("unsettled")
        )
        state = LookupTable.store(next_state, ["category"])
        if observation.get["unsettled"] == 0:
            break

    mean, half_width = col("mean"), col("reach")
    return state.entries.select(
        "category",
        "n_kept",
        (col("n_all") - col("n_kept")).alias("n_removed"),
        least(exp(mean - half_width), "least_price").alias("low_limit"),
        greatest(exp(mean + half_width), "greatest_price").alias("high_limit"),
    )


def trimmed_price_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reasonable price range for each category of ``warehouse_products``."""
    return compute_sigma_clipped_ranges(read_table(spark, sf_dir, "warehouse_products"))
