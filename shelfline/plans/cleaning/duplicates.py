"""Conflict detection and field-level merging for records with the same day and id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from shelfline.functions.values import is_finite, join_matching_names
from shelfline.operators.columns import fill_defaults
from shelfline.plans.cleaning.products import AMOUNTS, DEFAULTS, read_numbers
from shelfline.plans.snapshots import SNAPSHOT_KEY
from shelfline.schemas import MAX_PRICE
from shelfline.sources.tables import read_table

CORE_FIELDS = ("title", "category", "brand", "price", "stock")


def _parse_records_with_id(records: DataFrame) -> DataFrame:
    return read_numbers(records).where("id IS NOT NULL")


def find_conflicts(records: DataFrame) -> DataFrame:
    """Report record count, version count and conflicting fields per day and duplicated id."""

    def has_conflict(name: str) -> Column:
        # Hashing makes nulls comparable and keeps strings out of the second shuffle.
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    versions = (
        _parse_records_with_id(records).groupBy(*SNAPSHOT_KEY, *CORE_FIELDS).count()
    )
    finite_price = when(is_finite(col("price")), col("price"))
    aggregations = {
        "n_copies": F.sum("count"),
        "n_versions": count("*"),
        "conflict_fields": join_matching_names(
            {name: has_conflict(name) for name in CORE_FIELDS}
        ),
        "min_price": F.min(finite_price),
        "max_price": F.max(finite_price),
    }
    return (
        versions.groupBy(*SNAPSHOT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .where("n_copies > 1")
        .select("dt", "id", *aggregations)
    )


def merge_by_field(records: DataFrame) -> DataFrame:
    """Merge duplicates per day and id, taking the latest valid value of each field.

    Products without both a valid price and a valid stock are dropped. The two values may come from
    different records, so an invalid duplicate never overrides valid data.
    """
    validity_checks = {name: col(name).isNotNull() for name in CORE_FIELDS}
    validity_checks |= {
        "price": col("price").between(0, MAX_PRICE),
        "stock": col("stock") >= 0,
    }
    latest_values = [
        F.max(when(validity_checks[name], struct("landed_at", name)))[name].alias(name)
        for name in CORE_FIELDS
    ]
    merged = (
        _parse_records_with_id(records)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*latest_values, count("*").alias("n_copies"))
    )
    complete_records = fill_defaults(merged.dropna(subset=AMOUNTS), DEFAULTS)
    return complete_records.select("dt", "id", *CORE_FIELDS, "n_copies")


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the duplicates in ``raw_products`` and their conflicting fields, if any."""
    return find_conflicts(read_table(spark, sf_dir, "raw_products"))


def merge_duplicate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the duplicates in ``raw_products`` field by field."""
    return merge_by_field(read_table(spark, sf_dir, "raw_products"))
