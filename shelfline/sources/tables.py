"""Exported input tables for jobs, each stored as ``<name>.parquet`` in a common directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas

TABLES = {
    "api_pages": schemas.API_PAGE,
    "raw_lines": schemas.RAW_LINE,
    "raw_products": schemas.ARCHIVED_RECORD,
    "staged_products": schemas.CLEAN_PRODUCT,
    "warehouse_products": schemas.CLEAN_PRODUCT,
    "quality_rules": schemas.QUALITY_RULE,
}

# JSON text compresses so well that a table too small for Spark to split can still be slow to parse.
# Repartitioning on these keys distributes the rows evenly.
_JSON_TABLE_KEYS = {"api_pages": ["request_id"], "raw_lines": ["file_path", "line_no"]}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` using its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if name in _JSON_TABLE_KEYS and 2 * df.rdd.getNumPartitions() <= n_cores:
        return df.repartition(n_cores, *_JSON_TABLE_KEYS[name])
    return df
