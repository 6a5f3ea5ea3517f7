"""Quarantine rows that fail quality checks and report the most frequent invalid values."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from shelfline.functions.values import join_matching_names
from shelfline.operators.days import distinct_days
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.cleaning.products import read_numbers
from shelfline.plans.quality.gate import (
    CATEGORY_IS_VALID,
    ID_IS_PRESENT,
    PRICE_IS_IN_RANGE,
)
from shelfline.plans.snapshots import SNAPSHOT_KEY
from shelfline.schemas import CLEAN_PRODUCT, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.partitions import (
    repartition_for_write,
    overwrite_partitions,
    scan_partitions,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import Warehouse, load_table

log = logging.getLogger(__name__)

QUARANTINED_PRODUCT = struct_of(*CLEAN_PRODUCT, failed_checks=TEXT)

TOP_VALUES = 20


def with_failed_checks(products: DataFrame) -> DataFrame:
    """Add a ``failed_checks`` column listing the checks each row fails, empty for valid rows.

    Every row with a duplicate id within a day fails the uniqueness check.
    """
    duplicate_keys = (
        products.where("id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .count()
        .where("count > 1")
    )
    row_checks = ID_IS_PRESENT, PRICE_IS_IN_RANGE, CATEGORY_IS_VALID
    violations = {check.kind: check.violation() for check in row_checks}
    violations["unique"] = col("count").isNotNull()
    return (
        LookupTable.store(duplicate_keys, SNAPSHOT_KEY)
        .attach_to(products, "left")
        .select(
            *products.columns, join_matching_names(violations).alias("failed_checks")
        )
    )


def load_valid_rows(
    products: DataFrame, warehouse: Warehouse | None, quarantine_root: str
) -> int:
    """Quarantine invalid rows, load valid rows, and return the number of rows loaded.

    The input's date partitions are overwritten in both destinations, so reruns are idempotent.
    """
    days = distinct_days(products)
    validated = with_failed_checks(products)
    is_invalid = col("failed_checks") != ""
    quarantine_result = overwrite_partitions(
        repartition_for_write(validated.where(is_invalid)), quarantine_root, days
    )
    log.info("Quarantined %d rows in %s", quarantine_result.n_rows, quarantine_root)
    return load_table(validated.where(~is_invalid), warehouse, "replace_days", days)


def find_top_failing_values(
    records: DataFrame, n_values: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent invalid values in the raw records for each day and check.

    Values are reported as received, except for duplicate ids, which are reported as parsed.
    """
    parsed = read_numbers(
        records.selectExpr("*", "id AS id_text", "price AS price_text")
    )
    candidates = {
        "not_null": (ID_IS_PRESENT.violation(), col("id_text")),
        "unique": (col("id").isNotNull(), col("id").cast("string")),
        "between": (PRICE_IS_IN_RANGE.violation(), col("price_text")),
        "regex": (CATEGORY_IS_VALID.violation(), col("category")),
    }
    candidate_structs = [
        when(condition, struct(lit(name).alias("check_name"), value.alias("bad_value")))
        for name, (condition, value) in candidates.items()
    ]
    counts = (
        parsed.select("dt", inline(array(*candidate_structs)))
        .where("check_name IS NOT NULL")
        .groupBy("dt", "check_name", "bad_value")
        .agg(count("*").alias("n_records"))
        .where("check_name != 'unique' OR n_records > 1")
    )
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy("dt", "check_name").orderBy(
        desc("n_records"), "bad_value"
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n_values)
        .select("dt", "check_name", "place", "bad_value", "n_records")
    )


def quarantine_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid rows of ``staged_products`` and return the quarantined rows."""
    quarantine_root = new_scratch_path(spark)
    staged = read_table(spark, sf_dir, "staged_products")
    load_valid_rows(staged, Stores.scratch(spark).warehouse, quarantine_root)
    quarantined = scan_partitions(spark, quarantine_root, QUARANTINED_PRODUCT)
    return quarantined.select("dt", "id", "category", "price", "stock", "failed_checks")


def top_unexpected_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent invalid values in ``raw_products`` per day and check."""
    return find_top_failing_values(read_table(spark, sf_dir, "raw_products"))
