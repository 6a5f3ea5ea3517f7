"""Audit the request log for causes of failed attempts and catalog changes during pagination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    when,
)

from shelfline.functions.json_text import may_be_respelled, parse_object
from shelfline.functions.raw_values import whole_number
from shelfline.functions.values import sum_or_zero
from shelfline.plans.ingest.pages import (
    RECORDS_KEY,
    is_http_ok,
    page_schema,
    with_page_size,
)
from shelfline.schemas import API_RECORD, select_fields
from shelfline.sources.tables import read_table


def audit_attempts(pages: DataFrame) -> DataFrame:
    """Count requests by outcome, records, and empty and partial pages per day and attempt."""
    size = col("page_size")
    status = col("http_status")
    return (
        with_page_size(pages)
        .groupBy("dt", "attempt")
        .agg(
            count("*").alias("n_pages"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(status.isNotNull() & ~is_http_ok()).alias("n_http_errors"),
            count_if(is_http_ok() & size.isNull()).alias("n_invalid_bodies"),
            sum_or_zero(size).alias("n_records"),
            count_if(size == 0).alias("n_empty"),
            count_if((size > 0) & (size < col("page_limit"))).alias("n_short"),
            F.max("elapsed_ms").alias("slowest_ms"),
            F.min(when(size.isNull(), col("page_skip"))).alias("first_bad_skip"),
        )
    )


def find_cross_page_duplicates(pages: DataFrame) -> DataFrame:
    """Find ids that appear on multiple valid pages of an attempt, regardless of formatting."""

    def may_have_reformatted_ids(page: Column) -> Column:
        return exists(page[RECORDS_KEY]["id"], may_be_respelled)

    page = parse_object(
        col("body"),
        page_schema(select_fields(API_RECORD, "id")),
        may_have_reformatted_ids,
    )
    return (
        pages.where(is_http_ok())
        .select(
            "dt", "attempt", "page_skip", explode(page[RECORDS_KEY]["id"]).alias("id")
        )
        .groupBy("dt", "attempt", whole_number(col("id")).alias("id"))
        .agg(
            count_distinct("page_skip").alias("n_pages"),
            count("*").alias("n_copies"),
            F.min("page_skip").alias("first_skip"),
            F.max("page_skip").alias("last_skip"),
        )
        .where("id IS NOT NULL AND n_pages > 1")
    )


def page_fetch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report page, record and error counts for each attempt in ``api_pages``."""
    return audit_attempts(read_table(spark, sf_dir, "api_pages"))


def page_overlap_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products duplicated across an attempt's pages, which suggests others were skipped."""
    return find_cross_page_duplicates(read_table(spark, sf_dir, "api_pages"))
