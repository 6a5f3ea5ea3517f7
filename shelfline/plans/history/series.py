"""Daily price time series for each product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
)

from shelfline.functions.values import to_epoch_day
from shelfline.plans.snapshots import (
    get_daily_prices,
    daily_rows,
    product_history_window,
)
from shelfline.sources.tables import read_table

LOOKBACK_DAYS = 30


def forward_fill_daily(products: DataFrame) -> DataFrame:
    """Forward-fill price and stock for each day from a product's first snapshot to its last."""
    days_until_next = datediff(lead("dt").over(product_history_window()), "dt")
    return (
        daily_rows(products, "price", "stock")
        .withColumn("oldest_age", coalesce(days_until_next - 1, lit(0)))
        .withColumn("age_days", explode(sequence(lit(0), "oldest_age")))
        .select(
            "id",
            date_add("dt", "age_days").cast("string").alias("dt"),
            col("dt").alias("as_of_dt"),
            "age_days",
            "price",
            "stock",
        )
    )


def with_rolling_price_stats(
    products: DataFrame, n_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return daily prices with rolling statistics over the preceding ``n_days`` calendar days."""
    lookback_window = Window.partitionBy("id").orderBy("day").rangeBetween(-n_days, -1)
    return (
        get_daily_prices(products)
        .withColumn("day", to_epoch_day("dt"))
        .select(
            "dt",
            "id",
            "price",
            count("price").over(lookback_window).alias("n_prior"),
            F.min("price").over(lookback_window).alias("low_price"),
            F.max("price").over(lookback_window).alias("high_price"),
            avg("price").over(lookback_window).alias("mean_price"),
        )
        .withColumn("is_new_low", (col("price") < col("low_price")).eqNullSafe(True))
    )


def fill_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An unbroken daily series for every product of ``warehouse_products``."""
    return forward_fill_daily(read_table(spark, sf_dir, "warehouse_products"))


def rolling_price_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each price in ``warehouse_products`` against the low, high and mean of the month before."""
    return with_rolling_price_stats(read_table(spark, sf_dir, "warehouse_products"))
