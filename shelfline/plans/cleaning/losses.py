"""Audit the data that cleaning silently drops or nulls out, and store rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfline.functions.raw_values import PARSERS, has_fraction
from shelfline.functions.values import sum_or_zero
from shelfline.operators.days import distinct_days
from shelfline.operators.dedup import flag_top_row_per_key
from shelfline.plans.cleaning.products import (
    AMOUNTS,
    NUMBER_TYPES,
    TYPED_RECORD,
    is_valid,
    read_numbers,
    cast_records,
)
from shelfline.plans.snapshots import SNAPSHOT_KEY, DEDUP_ORDER
from shelfline.schemas import ARCHIVED_RECORD, DIMENSIONS, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.partitions import (
    repartition_for_write,
    overwrite_partitions,
    scan_partitions,
)
from shelfline.sources.tables import read_table

REJECTED_RECORD = struct_of(*ARCHIVED_RECORD, reason=TEXT)

_TYPED_FIELDS = (
    NUMBER_TYPES | dict.fromkeys(DIMENSIONS, "double") | {"created_at": "date"}
)
_PASSTHROUGH_FIELDS = (
    "title",
    "tags",
    "warrantyinformation",
    "shippinginformation",
    "source",
)


def _drop_reason() -> Column:
    """Return the reason a typed record fails validation, or null if it is valid."""
    return (
        when(col("price").isNull(), "price_missing")
        .when(col("price") < 0, "price_negative")
        .when(col("stock").isNull(), "stock_missing")
        .when(col("stock") < 0, "stock_negative")
    )


def reconcile_record_counts(records: DataFrame) -> DataFrame:
    """Break down daily raw counts into duplicate, invalid price, invalid stock and clean rows.

    ``lost_ids`` counts the products that are dropped despite having a valid record.
    """
    products = (
        read_numbers(records)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("n_copies"),
            bool_or(is_valid()).alias("had_valid_record"),
            F.max(struct(*AMOUNTS)).alias("survivor"),
        )
        .select("*", "survivor.*")
    )
    reason = _drop_reason()
    return products.groupBy("dt").agg(
        F.sum("n_copies").alias("raw_rows"),
        F.sum(col("n_copies") - 1).alias("duplicate_rows"),
        count_if(reason.startswith("price")).alias("bad_price_rows"),
        count_if(reason.startswith("stock")).alias("bad_stock_rows"),
        count_if(reason.isNull()).alias("clean_rows"),
        count_if(reason.isNotNull() & col("had_valid_record")).alias("lost_ids"),
    )


def count_cast_failures(records: DataFrame) -> DataFrame:
    """Count missing, unparseable, parseable and truncated values per day and typed field.

    ``top_unreadable`` is the most frequent unparseable value.
    """

    def check_cast(name: str, dtype: str) -> Column:
        raw_value = col("dimensions")[name] if name in DIMENSIONS else col(name)
        return struct(
            lit(name).alias("field_name"),
            raw_value.isNull().alias("is_missing"),
            when(PARSERS[dtype](raw_value).isNull(), raw_value).alias("unreadable"),
            (has_fraction(raw_value) if dtype == "bigint" else lit(False)).alias(
                "has_fraction"
            ),
        )

    cast_checks = array(
        *(check_cast(name, dtype) for name, dtype in _TYPED_FIELDS.items())
    )
    outcome_counts = (
        records.select("dt", inline(cast_checks))
        .groupBy("dt", "field_name", "is_missing", "unreadable")
        .agg(count("*").alias("n"), count_if("has_fraction").alias("n_fractions"))
    )
    n = col("n")
    is_unparseable = col("unreadable").isNotNull()
    is_parseable = ~col("is_missing") & ~is_unparseable
    most_frequent = F.min(when(is_unparseable, struct(-n, "unreadable")))
    return outcome_counts.groupBy("dt", "field_name").agg(
        sum_or_zero(when(col("is_missing"), n)).alias("n_missing"),
        sum_or_zero(when(is_unparseable, n)).alias("n_unreadable"),
        sum_or_zero(when(is_parseable, n)).alias("n_readable"),
        sum_or_zero(when(is_parseable, col("n_fractions"))).alias("n_cut"),
        most_frequent["unreadable"].alias("top_unreadable"),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops, unchanged, with a rejection ``reason``."""
    raw_cols = [name for name in records.columns if name not in _PASSTHROUGH_FIELDS]
    typed = cast_records(records.withColumn("raw", struct(*raw_cols)), "raw")
    sort_cols = [name for name in DEDUP_ORDER if name in TYPED_RECORD.names]
    flagged = flag_top_row_per_key(typed, SNAPSHOT_KEY, [*sort_cols, "raw"], "survives")
    reason = when(col("survives"), _drop_reason()).otherwise("duplicate")
    classified = flagged.select("raw.*", *_PASSTHROUGH_FIELDS, reason.alias("reason"))
    return classified.where("reason IS NOT NULL").select(*records.columns, "reason")


def write_rejects(records: DataFrame, root: str) -> int:
    """Overwrite the rejects partition for each day in ``records`` and return the reject count."""
    rejects = repartition_for_write(get_rejected_records(records))
    return overwrite_partitions(rejects, root, distinct_days(records)).n_rows


def audit_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the daily raw and clean row counts for ``raw_products``."""
    return reconcile_record_counts(read_table(spark, sf_dir, "raw_products"))


def cast_failure_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values in ``raw_products`` that casting nulls out or truncates."""
    return count_cast_failures(read_table(spark, sf_dir, "raw_products"))


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store rejected ``raw_products`` records for replay and return them with their reasons."""
    root = new_scratch_path(spark)
    write_rejects(read_table(spark, sf_dir, "raw_products"), root)
    rejects = read_numbers(scan_partitions(spark, root, REJECTED_RECORD))
    return rejects.select("dt", "id", *AMOUNTS, "reason")
