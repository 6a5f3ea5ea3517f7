"""Approximate statistics over the full raw archive using mergeable sketches, one scan each.

Sketches are aggregated in two stages: first per bucket of the input, then across buckets. This
prevents a single task from having to merge a sketch from every scan task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from shelfline.functions.values import is_finite
from shelfline.operators.columns import fill_defaults
from shelfline.operators.hot_keys import compute_salt
from shelfline.plans.cleaning.products import DEFAULTS, read_numbers
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.partitions import overwrite_partitions, scan_partitions
from shelfline.sources.tables import read_table

DISTINCT_SUMMARY = struct_of(
    dt=TEXT, field_name=TEXT, n_values=LONG, sketch=BinaryType()
)
DISTINCT_FIELDS = ("id", "title", "brand")
HEAVY_HITTER_FIELDS = ("id", "title", "brand", "category")
PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error below 0.0004 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# Tracking this many items bounds the count error at 0.03% of the total row count.
_ITEMS_TRACKED = 10_000
# Midway between the share that must be reported (1%) and the one that must not (0.5%).
HEAVY_HITTER_MIN_SHARE = 0.0075


def build_distinct_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch per day and field.

    Each sketch takes a few kilobytes and can be merged to estimate distinct counts for any period.
    """

    def build_summary(name: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("field_name"),
            count(name).alias("n_values"),
            hll_sketch_agg(hashed, _LOG_REGISTERS).alias("sketch"),
        )

    summaries = array(*map(build_summary, DISTINCT_FIELDS)).alias("summaries")
    return (
        read_numbers(records)
        .groupBy("dt")
        .agg(summaries)
        .select("dt", inline("summaries"))
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per day, per month and overall (``all``)."""
    periods = array("dt", substring_index("dt", "-", 2), lit("all"))
    return (
        summaries.withColumn("period_name", explode(periods))
        .groupBy("period_name", "field_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_price_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of valid prices per category and overall (with a null category)."""
    price = col("price")
    salted_prices = fill_defaults(read_numbers(records), DEFAULTS).select(
        "category", compute_salt(records).alias("part"), "price"
    )
    partial_sketches = (
        salted_prices.where(is_finite(price) & (price >= 0))
        .groupBy("category", "part")
        .agg(
            count("*").alias("n_prices"),
            kll_sketch_agg_double(price, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.rollup("category").agg(
        F.sum("n_prices").alias("n_prices"),
        expr("kll_merge_agg_double(sketch)").alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("pct"), quantiles.alias("approx_price")
    )
    return merged_sketches.select("category", "n_prices", inline(pairs)).select(
        "category", "pct", "n_prices", "approx_price"
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find values in each key field whose estimated share of rows is at least ``min_share``."""
    salted_values = read_numbers(records).select(
        compute_salt(records).alias("part"),
        *(col(name).cast("string") for name in HEAVY_HITTER_FIELDS),
    )
    partial_sketches = salted_values.groupBy("part").agg(
        count("*").alias("n_total"),
        *(
            expr(f"approx_top_k_accumulate({name}, {_ITEMS_TRACKED})").alias(name)
            for name in HEAVY_HITTER_FIELDS
        ),
    )
    merged_sketches = (
        partial_sketches.unpivot(
            "n_total", list(HEAVY_HITTER_FIELDS), "field_name", "sketch"
        )
        .groupBy("field_name")
        .agg(
            F.sum("n_total").alias("n_total"),
            expr(f"approx_top_k_combine(sketch, {_ITEMS_TRACKED})").alias("sketch"),
        )
    )
    # At most 1 / min_share values can reach that share; double it to allow for estimation error.
    top_k = expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})")
    return (
        merged_sketches.select("field_name", inline(top_k), "n_total")
        .toDF("field_name", "field_value", "approx_count", "n_total")
        .where(col("field_value").isNotNull())
        .where(col("approx_count") >= min_share * col("n_total"))
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily sketches of ``raw_products`` and estimate distinct ids, titles and brands."""
    sketch_root = new_scratch_path(spark)
    overwrite_partitions(
        build_distinct_sketches(read_table(spark, sf_dir, "raw_products")), sketch_root
    )
    return estimate_distinct_by_period(
        scan_partitions(spark, sketch_root, DISTINCT_SUMMARY)
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price percentiles in ``raw_products`` to help set check thresholds."""
    return estimate_price_quantiles(read_table(spark, sf_dir, "raw_products"))


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent ids, titles, brands and categories in ``raw_products``, e.g. placeholders."""
    return find_heavy_hitters(read_table(spark, sf_dir, "raw_products"))
