"""Detect schema drift by profiling the feed's fields and types without a predefined schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import ArrayType

from shelfline.functions.json_text import (
    is_json_object,
    get_member_types,
    blank_string_values,
    parse_object,
)
from shelfline.functions.values import sum_or_zero
from shelfline.plans.ingest.pages import RECORDS_KEY, is_valid_page
from shelfline.schemas import API_RECORD, TEXT, struct_of
from shelfline.sources.tables import read_table


def _count_value_types(records: DataFrame, blanked_json: Column) -> DataFrame:
    """Count records by day, top-level key and value type."""
    return (
        records.select(
            "dt", inline(get_member_types(blanked_json)).alias("field_name", "kind")
        )
        .groupBy("dt", "field_name", "kind")
        .agg(count("*").alias("n"))
    )


def summarise_field_types(pages: DataFrame) -> DataFrame:
    """Report counts and date ranges per key and JSON type in valid pages, flagging known keys."""
    page = parse_object(
        blank_string_values(col("body")), struct_of(**{RECORDS_KEY: ArrayType(TEXT)})
    )
    elements = pages.where(is_valid_page()).select(
        "dt", explode(page[RECORDS_KEY]).alias("shape")
    )
    json_type = when(col("kind") == "integer", "number").otherwise(col("kind"))
    return (
        _count_value_types(elements.where(col("shape").startswith("{")), col("shape"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.sum("n").alias("n_records"),
            count_distinct("dt").alias("n_days"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("is_kept", col("field_name").isin(API_RECORD.names))
    )


def infer_daily_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values for each day and key."""
    value_type = nullif(col("kind"), lit("null"))

    def all_types_in(*allowed_types: str) -> Column:
        return bool_and(value_type.isin(*allowed_types))

    inferred_type = (
        when(all_types_in("integer"), "long")
        .when(all_types_in("integer", "number"), "double")
        .when(all_types_in("boolean"), "boolean")
        .when(all_types_in("array"), "array")
        .when(all_types_in("object"), "struct")
        .otherwise("string")
    )
    return (
        _count_value_types(
            lines.where(is_json_object(col("line_text"))),
            blank_string_values(col("line_text")),
        )
        .groupBy("dt", "field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("n").alias("n_present"),
            sum_or_zero(when(value_type.isNull(), col("n"))).alias("n_null"),
        )
    )


def api_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fields and types in ``api_pages`` over time, including those extraction drops."""
    return summarise_field_types(read_table(spark, sf_dir, "api_pages"))


def infer_raw_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the daily schema of ``raw_lines`` to expose changes in field types."""
    return infer_daily_schemas(read_table(spark, sf_dir, "raw_lines"))
