"""Test-load an external warehouse over JDBC and reconcile the result."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exists, lit, when

from shelfline.frames import empty_frame
from shelfline.functions.values import is_finite
from shelfline.operators.days import distinct_days, is_in_days
from shelfline.plans.results import with_day_totals
from shelfline.schemas import CLEAN_PRODUCT, DOUBLE
from shelfline.scratch import is_single_process
from shelfline.sources.jdbc import JdbcWarehouse
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import load_table


def create_in_memory_warehouse(spark: SparkSession) -> JdbcWarehouse | None:
    """Create an in-memory warehouse on Spark's bundled Derby, if all tasks run in one process."""
    if not is_single_process(spark):
        return None
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcWarehouse(url, "products_clean", user="app", password=uuid.uuid4().hex)


def load_and_reconcile(
    products: DataFrame, warehouse: JdbcWarehouse | None
) -> DataFrame:
    """Overwrite the days in ``products`` over JDBC and report staged versus loaded row counts.

    Many databases cannot store NaN or infinity, so a day with ``non_finite_rows`` is marked
    ``refused`` and left unchanged in the warehouse. Without a warehouse, all days are ``skipped``.
    """
    spark = products.sparkSession
    double_values = array(
        *(field.name for field in CLEAN_PRODUCT if field.dataType == DOUBLE)
    )
    has_non_finite = exists(double_values, lambda x: ~is_finite(x))
    is_refused = is_in_days(distinct_days(products.where(has_non_finite)))
    load_table(products.where(~is_refused), warehouse, "replace_days")
    status = (
        when(is_refused, "refused").otherwise("loaded") if warehouse else lit("skipped")
    )
    staged_counts = products.groupBy("dt", status.alias("status")).agg(
        count("*").alias("staged_rows"),
        count_if(has_non_finite).alias("non_finite_rows"),
    )
    loaded_df = (
        warehouse.read(spark) if warehouse else empty_frame(spark, CLEAN_PRODUCT)
    )
    return with_day_totals(
        staged_counts, loaded_df, loaded_rows=count("*"), loaded_stock=F.sum("stock")
    )


def load_external_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load ``staged_products`` over JDBC into a temporary table and reconcile row counts.

    The in-memory table is unavailable on a cluster, so the load has no target and is skipped.
    """
    staged_df = read_table(spark, sf_dir, "staged_products")
    return load_and_reconcile(staged_df, create_in_memory_warehouse(spark))
