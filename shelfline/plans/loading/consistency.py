"""Detect and repair warehouse inconsistencies caused by retried or missed loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from shelfline.operators.days import distinct_days, is_in_days
from shelfline.plans.results import flatten_products
from shelfline.plans.snapshots import SNAPSHOT_KEY, DEDUP_ORDER, daily_rows
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import CatalogWarehouse, load_table

log = logging.getLogger(__name__)


def reconcile(staged_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Count ids per day that are on one side only, different, unevenly duplicated or identical.

    Full rows are read and shuffled only for days present on both sides.
    """
    is_common_day = is_in_days(
        set(distinct_days(staged_df)) & set(distinct_days(warehouse_df))
    )
    combined_df = staged_df.withColumns({"here": lit(1), "there": lit(0)}).unionByName(
        warehouse_df.withColumns({"here": lit(0), "there": lit(1)})
    )
    n_staged = col("here")
    n_warehouse = col("there")
    count_aggs = F.sum(n_staged).alias("here"), F.sum(n_warehouse).alias("there")

    row_counts = (
        combined_df.where(is_common_day)
        .groupBy(*SNAPSHOT_KEY, *DEDUP_ORDER)
        .agg(*count_aggs)
    )
    id_counts = (
        row_counts.select(*SNAPSHOT_KEY, n_staged, n_warehouse)
        .unionByName(
            combined_df.where(~is_common_day).select(
                *SNAPSHOT_KEY, n_staged, n_warehouse
            )
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *count_aggs,
            bool_or((n_staged == 0) | (n_warehouse == 0)).alias("has_unmatched_row"),
            bool_or(n_staged != n_warehouse).alias("has_uneven_row"),
        )
    )
    status_rules = {
        "only_staged": n_warehouse == 0,
        "only_warehouse": n_staged == 0,
        "n_different": col("has_unmatched_row"),
        "n_repeated": col("has_uneven_row"),
        "n_same": lit(True),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in status_rules.items())
    )
    return id_counts.groupBy("dt").agg(
        F.sum(n_staged).alias("staged_rows"),
        F.sum(n_warehouse).alias("warehouse_rows"),
        *(count_if(status == name).alias(name) for name in status_rules),
    )


def deduplicate_warehouse(
    spark: SparkSession, warehouse: CatalogWarehouse
) -> dict[str, int]:
    """Rewrite only partitions with duplicate ids and return the number of rows removed per day."""
    warehouse.ensure_table(spark)
    products = warehouse.read(spark)
    n_duplicates = (count("*") - count_distinct(struct("id"))).alias("surplus")
    removed_by_day = dict(
        sorted(products.groupBy("dt").agg(n_duplicates).where("surplus > 0").collect())
    )
    warehouse.rewrite_days(
        daily_rows(products.where(is_in_days(removed_by_day))), removed_by_day
    )
    for day, n_rows in removed_by_day.items():
        log.info("%s: removed %d repeated rows", day, n_rows)
    return removed_by_day


def reconcile_staged_with_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What of ``staged_products`` is unloaded, doubled or different in ``warehouse_products``."""
    staged_df = read_table(spark, sf_dir, "staged_products")
    return reconcile(staged_df, read_table(spark, sf_dir, "warehouse_products"))


def repair_duplicate_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce a table of ``warehouse_products`` to one row per day and product, and return it."""
    warehouse = Stores.scratch(spark).warehouse
    load_table(read_table(spark, sf_dir, "warehouse_products"), warehouse)
    deduplicate_warehouse(spark, warehouse)
    return flatten_products(warehouse.read(spark))
