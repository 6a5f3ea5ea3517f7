"""Detect category-level price drift and product-level outliers that the range check misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    struct,
    when,
)

from shelfline.functions.values import is_finite, sum_or_zero
from shelfline.operators.days import distinct_days, is_in_days
from shelfline.operators.hot_keys import LookupTable
from shelfline.operators.running_totals import lower_median, with_running_total
from shelfline.sources.tables import read_table

OUTLIER_FACTOR = 10


def _filter_finite_prices(products: DataFrame) -> DataFrame:
    return products.where(is_finite(col("price")))


def compute_ks_distances(products: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from baseline prices per day and category.

    The maximum difference between two empirical CDFs occurs at, or just before, a step of either
    one. Evaluating at each day's own prices is therefore sufficient, so the baseline CDF is
    computed once rather than once per day.
    """
    counts = (
        _filter_finite_prices(products)
        .select("category", "price", "dt")
        .unionByName(
            _filter_finite_prices(baseline).select("category", "price"),
            allowMissingColumns=True,
        )
        .groupBy("category", "price", "dt")
        .agg(count("*").alias("n"))
    )
    is_baseline = col("dt").isNull()
    # The collected list is bounded: each price has at most one entry per day.
    counts_by_price = counts.groupBy("category", "price").agg(
        sum_or_zero(when(is_baseline, col("n"))).alias("base"),
        collect_list(when(~is_baseline, struct("dt", "n"))).alias("days"),
    )
    cumulative_counts = with_running_total(
        counts_by_price, ["category"], "price", "base"
    )
    cumulative_counts = cumulative_counts.select("*", inline("days")).drop("days")
    cumulative_counts = with_running_total(
        cumulative_counts, ["dt", "category"], "price", "n"
    )

    cdf_diff_at = expr("n_so_far / n_total - try_divide(base_so_far, base_total)")
    cdf_diff_before = expr(
        "(n_so_far - n) / n_total - try_divide(base_so_far - base, base_total)"
    )
    return cumulative_counts.groupBy("dt", "category").agg(
        F.max("n_total").alias("n_rows"),
        F.max("base_total").alias("n_baseline"),
        F.max(greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_before))).alias("distance"),
    )


def find_median_outliers(
    products: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below the daily category median."""
    group_keys = ["dt", "category"]
    prices = _filter_finite_prices(products).select("dt", "id", "category", "price")
    medians = LookupTable.store(
        lower_median(prices, group_keys, "price", "median_price"), group_keys
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        medians.attach_to(prices)
        .select(*prices.columns, median, direction.alias("direction"))
        .where("direction IS NOT NULL")
    )


def price_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure daily price drift in ``staged_products`` against the latest day in the warehouse."""
    history = read_table(spark, sf_dir, "warehouse_products")
    baseline = history.where(is_in_days(distinct_days(history)[-1:]))
    return compute_ks_distances(read_table(spark, sf_dir, "staged_products"), baseline)


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find prices in ``staged_products`` more than 10x above or below the daily category median."""
    return find_median_outliers(read_table(spark, sf_dir, "staged_products"))
