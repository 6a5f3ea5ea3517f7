"""The clean zone: Snappy Parquet with the 18 clean columns, partitioned by day.

An invalid record that ranks first for its day and id is excluded from the zone, but must still
supersede lower-ranked, late-arriving duplicates. Such records are stored under ``_invalid``, next
to the daily partitions and hidden from readers.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.frames import empty_frame
from shelfline.schemas import CLEAN_PRODUCT
from shelfline.sources.journal import JournaledRewriter
from shelfline.sources.partitions import (
    WriteResult,
    repartition_for_write,
    list_days,
    overwrite_partitions,
    scan_partitions,
)

VALID_FLAG = "is_valid"


def _invalid_root(root: str) -> str:
    return f"{root}/_invalid"


def _replace_products(
    products: DataFrame, root: str, days: Iterable[str]
) -> WriteResult:
    df = repartition_for_write(products.select(CLEAN_PRODUCT.names))
    return overwrite_partitions(df, root, days, store_empty_days=True)


def _replace_deduplicated_rows(
    winners: DataFrame, root: str, days: Collection[str]
) -> WriteResult:
    invalid_df = winners.where(~col(VALID_FLAG)).select(CLEAN_PRODUCT.names)
    overwrite_partitions(repartition_for_write(invalid_df), _invalid_root(root), days)
    return _replace_products(winners.where(VALID_FLAG), root, days)


def _rewriter(root: str) -> JournaledRewriter:
    return JournaledRewriter(
        root, lambda winners, days: _replace_deduplicated_rows(winners, root, days)
    )


def recover_clean_zone(spark: SparkSession, root: str) -> None:
    """Complete an interrupted merge or repair."""
    _rewriter(root).recover(spark)


def write_clean_days(
    products: DataFrame, root: str, days: Collection[str] = ()
) -> WriteResult:
    """Overwrite the partitions in ``products`` and truncate any of ``days`` without new rows."""
    spark = products.sparkSession
    recover_clean_zone(spark, root)
    result = _replace_products(products, root, days)
    if stale_days := {*days, *result.days}.intersection(
        list_days(spark, _invalid_root(root))
    ):
        overwrite_partitions(
            empty_frame(spark, CLEAN_PRODUCT), _invalid_root(root), stale_days
        )
    return result


def write_winners(winners: DataFrame, root: str, days: Collection[str]) -> WriteResult:
    """Overwrite ``days`` with deduplicated rows and return write metrics for the valid ones.

    ``winners`` must have the clean columns and ``is_valid``.
    """
    recover_clean_zone(winners.sparkSession, root)
    winners.persist()
    try:
        return _replace_deduplicated_rows(winners, root, days)
    finally:
        winners.unpersist()


def rewrite_deduplicated_rows(
    winners: DataFrame, root: str, days: Collection[str]
) -> None:
    """Like :func:`write_winners`, for rows derived from :func:`scan_deduplicated_rows`.

    The rewrite is journaled, so an interruption does not lose data.
    """
    _rewriter(root).rewrite(winners, days)


def scan_deduplicated_rows(
    spark: SparkSession, root: str, days: Collection[str]
) -> DataFrame:
    """Read the valid and invalid deduplicated rows for ``days``, flagged by ``is_valid``."""
    recover_clean_zone(spark, root)
    invalid_df = scan_clean_days(spark, _invalid_root(root), days).withColumn(
        VALID_FLAG, lit(False)
    )
    return (
        scan_clean_days(spark, root, days)
        .withColumn(VALID_FLAG, lit(True))
        .union(invalid_df)
    )


def scan_clean_days(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the products for ``days`` (all by default)."""
    return scan_partitions(spark, root, CLEAN_PRODUCT, days)
