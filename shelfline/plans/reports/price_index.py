"""A chained price index over like-for-like products, unaffected by added or removed products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    struct,
    when,
)

from shelfline.plans.snapshots import daily_rows
from shelfline.sources.tables import read_table

BASE_LEVEL = 100


def chain_price_index(products: DataFrame) -> DataFrame:
    """Compute a daily index per category by chaining geometric mean price ratios.

    Log ratios are aggregated by the date each product last appeared in the category. Only the
    latest such date can be the category's previous day, which avoids a product-to-category join.
    """
    product_window = Window.partitionBy("id", "category").orderBy("dt")
    log_price = log(when(col("price") > 0, col("price")))
    daily_changes = (
        daily_rows(products, "category", "price")
        .withColumn("seen_dt", lag("dt").over(product_window))
        .withColumn("log_ratio", log_price - lag(log_price).over(product_window))
        .groupBy("dt", "category", "seen_dt")
        .agg(count("log_ratio").alias("n"), avg("log_ratio").alias("log_ratio"))
        .groupBy("dt", "category")
        .agg(F.max(struct("seen_dt", "n", "log_ratio")).alias("latest"))
    )
    category_window = Window.partitionBy("category").orderBy("dt")
    is_matched = col("latest.seen_dt") == lag("dt").over(category_window)
    log_ratio = coalesce("matched.log_ratio", lit(0.0))
    return daily_changes.withColumn("matched", when(is_matched, col("latest"))).select(
        "dt",
        "category",
        coalesce("matched.n", lit(0)).alias("n_matched"),
        exp(log_ratio).alias("day_ratio"),
        (BASE_LEVEL * exp(F.sum(log_ratio).over(category_window))).alias("price_index"),
    )


def category_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's price level over the days of ``warehouse_products``."""
    return chain_price_index(read_table(spark, sf_dir, "warehouse_products"))
