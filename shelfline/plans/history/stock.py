"""Estimate sales and restocking from stock changes between snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from shelfline.plans.snapshots import daily_rows, product_history_window
from shelfline.sources.tables import read_table


def find_stockout_periods(products: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots and the restock that ended it."""
    is_stockout = col("stock") == 0
    was_stockout = lag(is_stockout, default=False).over(product_history_window())
    is_period_start = is_stockout & ~col("was_out")
    return (
        daily_rows(products, "stock")
        .withColumn("was_out", was_stockout)
        .withColumn(
            "spell_no", count_if(is_period_start).over(product_history_window())
        )
        .where(is_stockout | col("was_out"))
        .groupBy("id", "spell_no")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max(when(is_stockout, col("dt"))).alias("end_dt"),
            count_if(is_stockout).alias("n_snapshots"),
            F.max(when(~is_stockout, struct("dt", "stock"))).alias("restock"),
        )
        .select(
            "id",
            "start_dt",
            "end_dt",
            "n_snapshots",
            (datediff("end_dt", "start_dt") + 1).alias("n_days"),
            col("restock.dt").alias("restock_dt"),
            col("restock.stock").alias("restock_units"),
        )
    )


def stock_movement_by_week(products: DataFrame) -> DataFrame:
    """Aggregate outflow and restocks by week and category, valuing outflow at the prior price."""
    stock_delta = col("change")
    outflow = greatest(-stock_delta, lit(0))
    return (
        daily_rows(products, "category", "price", "stock")
        .withColumn(
            "change", col("stock") - lag("stock").over(product_history_window())
        )
        .withColumn("earlier_price", lag("price").over(product_history_window()))
        .where(stock_delta.isNotNull())
        .groupBy(trunc("dt", "week").alias("week_start"), "category")
        .agg(
            count("*").alias("n_steps"),
            F.sum(outflow).alias("units_out"),
            F.sum(greatest(stock_delta, lit(0))).alias("units_in"),
            count_if(stock_delta > 0).alias("n_restocks"),
            F.sum(outflow * col("earlier_price")).alias("value_out"),
        )
    )


def stockout_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every period in which a product of ``warehouse_products`` was out of stock."""
    return find_stockout_periods(read_table(spark, sf_dir, "warehouse_products"))


def weekly_stock_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated weekly outflow and restocking for each category of ``warehouse_products``."""
    return stock_movement_by_week(read_table(spark, sf_dir, "warehouse_products"))
