"""Current-state table holding the latest record for each product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shelfline.plans.snapshots import latest_rows
from shelfline.schemas import CLEAN_PRODUCT, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import VersionedTable

# ``outcome`` records the last merge's action on the row: inserted, updated or kept.
CURRENT_PRODUCT = struct_of(*CLEAN_PRODUCT, outcome=TEXT)


def get_current_catalog(root: str) -> VersionedTable:
    """Return the current-state table stored at ``root``."""
    return VersionedTable(root, CURRENT_PRODUCT)


def seed_catalog(catalog: VersionedTable, warehouse_df: DataFrame) -> None:
    """Reinitialize the table from each product's latest warehouse row."""
    catalog.publish(latest_rows(warehouse_df).withColumn("outcome", lit("inserted")))


def merge_into_catalog(catalog: VersionedTable, staged_df: DataFrame) -> None:
    """Upsert staged products unless the stored row is newer. Rows are never deleted.

    Rows without an id or with an unreasonable price are skipped. A failed merge leaves the table
    unchanged.
    """
    record = struct(*CLEAN_PRODUCT.names)
    target_df = catalog.read(staged_df.sparkSession).select("id", record.alias("old"))
    source_df = latest_rows(staged_df.where("is_price_reasonable")).select(
        "id", record.alias("new")
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new.dt") >= col("old.dt"), "updated")
        .otherwise("kept")
    )
    latest_record = when(outcome == "kept", col("old")).otherwise(col("new"))
    merged_df = target_df.join(source_df, "id", "full").withColumn(
        "winner", latest_record
    )
    catalog.publish(merged_df.select("winner.*", outcome.alias("outcome")))


def upsert_current_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge ``staged_products`` into the newest states of ``warehouse_products``."""
    catalog = get_current_catalog(new_scratch_path(spark))
    seed_catalog(catalog, read_table(spark, sf_dir, "warehouse_products"))
    merge_into_catalog(catalog, read_table(spark, sf_dir, "staged_products"))
    return catalog.read(spark).select(
        "id", "dt", "title", "category", "brand", "price", "rating", "stock", "outcome"
    )
