"""Storage steps that write and read the clean zone and the warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfline.plans.results import flatten_products
from shelfline.schemas import CLEAN_PRODUCT
from shelfline.sources.partitions import (
    repartition_for_write,
    overwrite_partitions,
    scan_partitions,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import load_table


def _aggregate_daily_totals(products: DataFrame) -> DataFrame:
    aggregates = count("*").alias("n_rows"), F.sum("stock").alias("total_stock")
    return products.groupBy("dt").agg(*aggregates)


def compacted_day_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``staged_products`` as compacted partitions and read back the daily totals."""
    root = Stores.scratch(spark).clean
    overwrite_partitions(
        repartition_for_write(read_table(spark, sf_dir, "staged_products")), root
    )
    return _aggregate_daily_totals(scan_partitions(spark, root, CLEAN_PRODUCT))


def overwritten_day_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's totals in a zone of ``warehouse_products`` overwritten by ``staged_products``."""
    root = Stores.scratch(spark).clean
    for table in ("warehouse_products", "staged_products"):
        overwrite_partitions(
            repartition_for_write(read_table(spark, sf_dir, table)), root
        )
    return _aggregate_daily_totals(scan_partitions(spark, root, CLEAN_PRODUCT))


def reread_clean_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``staged_products`` to a zone and read it back with an explicit partition list."""
    root = Stores.scratch(spark).clean
    staged = repartition_for_write(read_table(spark, sf_dir, "staged_products"))
    days = overwrite_partitions(staged, root).days
    return flatten_products(scan_partitions(spark, root, CLEAN_PRODUCT, days))


def ensured_table_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ``staged_products``, rerun the idempotent ``ensure_table`` and return daily totals."""
    warehouse = Stores.scratch(spark).warehouse
    warehouse.ensure_table(spark)
    warehouse.append(
        repartition_for_write(read_table(spark, sf_dir, "staged_products"))
    )
    warehouse.ensure_table(spark)
    return _aggregate_daily_totals(warehouse.read(spark))


def loaded_clean_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ``staged_products`` into a new warehouse table and read it back."""
    warehouse = Stores.scratch(spark).warehouse
    load_table(read_table(spark, sf_dir, "staged_products"), warehouse)
    return flatten_products(warehouse.read(spark))
