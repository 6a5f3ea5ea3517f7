"""Load stage: write date partitions from the clean zone to the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shelfline.dates import resolve_batch_date
from shelfline.frames import small_frame
from shelfline.operators.checks import Check, validate_suite
from shelfline.operators.days import is_in_days
from shelfline.plans.quality.gate import LOAD_CHECKS, failed_checks
from shelfline.plans.results import flatten_products, with_day_totals
from shelfline.schemas import TEXT, struct_of
from shelfline.sources.clean_zone import (
    recover_clean_zone,
    scan_clean_days,
    write_clean_days,
)
from shelfline.sources.partitions import require_days
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import LoadMode, Warehouse, load_table


def load_days(
    spark: SparkSession, stores: Stores, days: Sequence[str], mode: LoadMode = "append"
) -> int:
    """Load ``days`` from the clean zone without validation and return the loaded row count."""
    recover_clean_zone(spark, stores.clean)
    if stores.warehouse is not None:
        require_days(spark, stores.clean, days)
    products = scan_clean_days(spark, stores.clean, days)
    return load_table(products, stores.warehouse, mode, compact=False)


def load_day(
    spark: SparkSession,
    stores: Stores,
    batch_date: str | None = None,
    mode: LoadMode = "append",
) -> int:
    """Load one batch date, defaulting to today in UTC, and return the loaded row count."""
    return load_days(spark, stores, [resolve_batch_date(batch_date)], mode)


def load_if_passing(
    products: DataFrame,
    warehouse: Warehouse | None,
    suite: Sequence[Check] = LOAD_CHECKS,
) -> dict[str, list[str]]:
    """Overwrite the days that pass validation in the warehouse; return failed checks by day."""
    failures = failed_checks(validate_suite(products, suite, ["dt"]).collect())
    passing_days = [day for day, day_failures in failures.items() if not day_failures]
    load_table(products.where(is_in_days(passing_days)), warehouse, "replace_days")
    return failures


def load_warehouse_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append ``staged_products`` to a table that holds ``warehouse_products``; return the table."""
    stores = Stores.scratch(spark)
    load_table(read_table(spark, sf_dir, "warehouse_products"), stores.warehouse)
    write_result = write_clean_days(
        read_table(spark, sf_dir, "staged_products"), stores.clean
    )
    load_days(spark, stores, write_result.days)
    return flatten_products(stores.warehouse.read(spark))


def load_passing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the passing days of ``staged_products`` over ``warehouse_products``; sum up each day."""
    warehouse = Stores.scratch(spark).warehouse
    load_table(read_table(spark, sf_dir, "warehouse_products"), warehouse)
    outcomes = dict.fromkeys(warehouse.days(spark), "untouched")
    failures = load_if_passing(read_table(spark, sf_dir, "staged_products"), warehouse)
    for day, day_failures in failures.items():
        if day_failures:
            outcomes[day] = "rejected"
        else:
            outcomes[day] = "replaced" if day in outcomes else "loaded"
    return with_day_totals(
        small_frame(spark, outcomes.items(), struct_of(dt=TEXT, outcome=TEXT)),
        warehouse.read(spark),
        n_rows=count("*"),
        n_ids=count_distinct("id"),
        total_stock=F.sum("stock"),
        total_price=F.sum("price"),
    )
