"""Correct days on which a whole category was priced in the wrong unit, such as cents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, struct

from shelfline.functions.values import is_positive
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.snapshots import latest_rows
from shelfline.sources.tables import read_table

GROUP = ("dt", "category")

# Minimum fraction and number of known products with the same scale factor to flag a unit mismatch.
MIN_AGREEMENT = 0.75
MIN_PRODUCTS = 3


def detect_unit_mismatches(staged: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find days and categories whose prices shifted by a common power of ten, ``unit_factor``."""
    is_priced = is_positive(col("price"))
    known_prices = latest_rows(warehouse.where(is_priced), "price").selectExpr(
        "id", "price AS known_price"
    )
    staged_prices = (
        staged.where(is_priced).groupBy("id", *GROUP).agg(F.max("price").alias("price"))
    )
    exponent = F.round(log10("price") - log10("known_price")).cast("int").alias("power")
    exponent_counts = (
        staged_prices.join(known_prices, "id")
        .groupBy(*GROUP, exponent)
        .agg(count("*").alias("n"))
    )
    mode_count = col("winner.n")
    return (
        exponent_counts.groupBy(*GROUP)
        .agg(F.sum("n").alias("n_known"), F.max(struct("n", "power")).alias("winner"))
        .where(
            (mode_count >= MIN_PRODUCTS)
            & (mode_count >= MIN_AGREEMENT * col("n_known"))
        )
        .where("winner.power != 0")
        .select(*GROUP, F.pow(10, "winner.power").alias("unit_factor"))
    )


def rescale_prices(staged: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return staged rows in the wrong unit, including new products, with a ``corrected_price``."""
    return (
        LookupTable.store(detect_unit_mismatches(staged, warehouse), GROUP)
        .attach_to(staged.select(*GROUP, "id", "price"))
        .withColumn("corrected_price", col("price") / col("unit_factor"))
    )


def correct_price_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct the prices in ``staged_products`` whose unit differs from the warehouse's."""
    staged = read_table(spark, sf_dir, "staged_products")
    return rescale_prices(staged, read_table(spark, sf_dir, "warehouse_products"))
