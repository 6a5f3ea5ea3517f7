"""Sanitize invalid categories, canonicalize brand spellings and forward-fill default labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from shelfline.functions.text import brand_key
from shelfline.operators.days import distinct_days
from shelfline.operators.hot_keys import LookupTable, with_group_aggregates
from shelfline.plans.cleaning.products import DEFAULTS
from shelfline.plans.quality.gate import CATEGORY_IS_VALID
from shelfline.plans.snapshots import daily_rows, product_history_window
from shelfline.schemas import DEFAULT_BRAND, DEFAULT_CATEGORY
from shelfline.scratch import materialize
from shelfline.sources.clean_zone import (
    recover_clean_zone,
    rewrite_deduplicated_rows,
    scan_clean_days,
    scan_deduplicated_rows,
    write_clean_days,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table


def sanitize_category() -> Column:
    """If ``category`` fails validation, replace each run of invalid characters with one space."""
    sanitized = trim(regexp_replace("category", r"[^A-Za-z0-9_\-]+", " "))
    repaired = when(sanitized == "", DEFAULT_CATEGORY).otherwise(sanitized)
    return when(CATEGORY_IS_VALID.violation(), repaired).otherwise(col("category"))


def repair_categories(spark: SparkSession, clean_root: str) -> DataFrame:
    """Rewrite the clean partitions that contain invalid categories and return one row per repair.

    ``is_known`` indicates whether the repaired name was already in use. No rows are lost if the
    job is interrupted.
    """
    recover_clean_zone(spark, clean_root)
    counts = materialize(
        scan_clean_days(spark, clean_root).groupBy("category", "dt").count()
    )
    invalid = counts.where(CATEGORY_IS_VALID.violation())
    days = distinct_days(invalid)
    affected = scan_deduplicated_rows(spark, clean_root, days)
    rewrite_deduplicated_rows(
        affected.withColumn("category", sanitize_category()), clean_root, days
    )

    repairs = invalid.groupBy(
        "category", sanitize_category().alias("repaired_category")
    ).agg(F.sum("count").alias("n_rows"), count("*").alias("n_days"))
    known_categories = counts.select(
        col("category").alias("repaired_category"), lit(True).alias("in_use")
    )
    return (
        LookupTable.store(known_categories.distinct(), ["repaired_category"])
        .attach_to(repairs, "left")
        .select(*repairs.columns, col("in_use").isNotNull().alias("is_known"))
    )


def build_canonical_brand_map(products: DataFrame) -> DataFrame:
    """Map the case and punctuation variants of a brand to the spelling most products use."""
    spellings = (
        products.groupBy("brand")
        .agg(count_distinct("id").alias("n_products"))
        .withColumn("brand_key", brand_key("brand"))
    )
    ranked = with_group_aggregates(
        spellings,
        ["brand_key"],
        col("brand"),
        best=(F.min, struct(-col("n_products"), "brand")),
    )
    canonical = when(col("brand_key") == "", DEFAULT_BRAND).otherwise(col("best.brand"))
    return ranked.select(
        "brand", "brand_key", canonical.alias("canonical_brand"), "n_products"
    )


def forward_fill_labels(products: DataFrame) -> DataFrame:
    """Return daily rows with a default brand or category, filled from the last non-default value.

    ``<column>_from_dt`` is the source date of the filled value. Later days are never used.
    """
    df = daily_rows(products, *DEFAULTS)
    has_default = lit(False)
    filled_cols = []
    source_date_cols = []
    for name, default in DEFAULTS.items():
        is_default = col(name) == default
        non_default = when(~is_default, struct("dt", name))
        last_known = when(
            is_default,
            last(non_default, ignorenulls=True).over(product_history_window()),
        )
        df = df.withColumn(f"last_{name}", last_known)
        has_default |= is_default
        filled_cols.append(coalesce(f"last_{name}.{name}", name).alias(name))
        source_date_cols.append(col(f"last_{name}.dt").alias(f"{name}_from_dt"))
    return df.where(has_default).select("dt", "id", *filled_cols, *source_date_cols)


def repair_category_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the ``staged_products`` categories that fail validation and return the repairs."""
    stores = Stores.scratch(spark)
    write_clean_days(read_table(spark, sf_dir, "staged_products"), stores.clean)
    return repair_categories(spark, stores.clean)


def canonical_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A single name for all spellings of each brand in ``warehouse_products``."""
    return build_canonical_brand_map(read_table(spark, sf_dir, "warehouse_products"))


def fill_defaults_from_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace default labels in ``warehouse_products`` by each product's last known real ones."""
    return forward_fill_labels(read_table(spark, sf_dir, "warehouse_products"))
