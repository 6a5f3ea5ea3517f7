"""Daily assortment reports: stock levels, stock value and top-rated products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, row_number, when

from shelfline.plans.snapshots import daily_rows
from shelfline.sources.tables import read_table

TOP_PRODUCTS = 10
MAX_RATING = 5


def roll_up_inventory(products: DataFrame) -> DataFrame:
    """Compute daily totals at three grains: ``brand`` within category, ``category`` and ``day``."""
    aggregations = {
        "n_products": count("*"),
        "n_out_of_stock": count_if(col("stock") == 0),
        "total_stock": F.sum("stock"),
        "stock_value": F.sum(col("price") * col("stock")),
        "price_sum": F.sum("price"),
    }
    group_keys = ["dt", "category", "brand"]
    # Pre-aggregate at the finest grain so the grouping sets do not triple every product row.
    by_brand = (
        daily_rows(products, "category", "brand", "price", "stock")
        .groupBy(group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    grain = (
        when(grouping("category") == 1, "day")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    return (
        by_brand.groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in aggregations))
        .select("dt", "grain", "category", "brand", *aggregations)
        .withColumn("mean_price", col("price_sum") / col("n_products"))
        .drop("price_sum")
    )


def get_top_rated_products(
    products: DataFrame, n_products: int = TOP_PRODUCTS
) -> DataFrame:
    """Return top-rated in-stock products per day and category, breaking ties by lowest price."""
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy("dt", "category").orderBy(
        desc("rating"), "price", "id"
    )
    return (
        daily_rows(products, "title", "category", "price", "rating", "stock")
        .where((col("stock") > 0) & col("rating").between(0, MAX_RATING))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n_products)
        .select("dt", "category", "place", "id", "title", "rating", "price")
    )


def inventory_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily assortment, stock and stock value of ``warehouse_products``."""
    return roll_up_inventory(read_table(spark, sf_dir, "warehouse_products"))


def top_rated_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's ten best-rated products in every category of ``warehouse_products``."""
    return get_top_rated_products(read_table(spark, sf_dir, "warehouse_products"))
