"""Ingestion steps that turn API pages into raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.frames import lower_names
from shelfline.operators.columns import project_fields, add_lineage_columns
from shelfline.plans.ingest.pages import is_valid_page, unnest_pages
from shelfline.plans.ingest.raw_files import restore_raw_files
from shelfline.plans.results import flatten_products
from shelfline.schemas import API_RECORD, SOURCE_NAME
from shelfline.sources.raw_zone import scan_raw_jsonl, write_raw_jsonl
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table


def page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the valid pages of ``api_pages`` into records with their request id and position."""
    pages = read_table(spark, sf_dir, "api_pages").where(is_valid_page())
    return flatten_products(unnest_pages(pages, keep=["request_id"]))


def api_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project ``raw_products`` onto the twelve fields of the API record schema."""
    records = project_fields(read_table(spark, sf_dir, "raw_products"), API_RECORD)
    return flatten_products(lower_names(records))


def records_with_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the ingestion lineage columns to ``raw_products``, replacing corrupt lineage values."""
    records = read_table(spark, sf_dir, "raw_products")
    with_lineage = add_lineage_columns(records, col("dt"), SOURCE_NAME)
    return with_lineage.select("dt", "id", "title", "created_at", "source")


def round_trip_raw_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``raw_products`` to a raw zone as gzipped JSON Lines and read it back."""
    root = Stores.scratch(spark).raw
    write_raw_jsonl(read_table(spark, sf_dir, "raw_products"), root)
    return flatten_products(scan_raw_jsonl(spark, root))


def raw_file_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the files in ``raw_lines`` and read their raw records."""
    root = Stores.scratch(spark).raw
    days = restore_raw_files(read_table(spark, sf_dir, "raw_lines"), root)
    return flatten_products(scan_raw_jsonl(spark, root, days))
