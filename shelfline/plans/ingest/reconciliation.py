"""Reconcile the raw zone with the API responses by field and JSON type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from shelfline.functions.json_text import (
    is_json_object,
    get_object_entries,
    tag_scalars,
    get_tagged_type,
)
from shelfline.plans.ingest.extract import (
    extract_days,
    filter_pages_by_attempt,
    get_first_successful_attempts,
)
from shelfline.plans.ingest.pages import RECORDS_KEY
from shelfline.schemas import API_RECORD, DIMENSIONS, TEXT, struct_of
from shelfline.sources.raw_zone import scan_raw_lines
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table


def _explode_known_fields(records: DataFrame) -> DataFrame:
    """Explode each tagged ``record`` into one row per known key and nested dimension."""

    def qualify_key(entry: Column) -> Column:
        return entry.withField("key", concat(lit("dimensions."), entry["key"]))

    key, value = col("key"), col("value")
    top_level_entry = array(struct(key, value))
    dimensions = F.filter(
        get_object_entries(value), lambda entry: entry["key"].isin(*DIMENSIONS)
    )
    flattened_entries = when(
        (key == "dimensions") & (get_tagged_type(value) == "object"),
        concat(top_level_entry, transform(dimensions, qualify_key)),
    ).otherwise(top_level_entry)
    return (
        records.select("dt", inline(get_object_entries(col("record"))))
        .where(key.isin(API_RECORD.names))
        .select("dt", inline(flattened_entries))
        .select(
            "dt",
            key.alias("field_name"),
            get_tagged_type(value).alias("json_type"),
            value,
        )
    )


def _parse_source_records(pages: DataFrame) -> DataFrame:
    page = from_json(
        tag_scalars(col("body")), struct_of(**{RECORDS_KEY: ArrayType(TEXT)})
    )
    elements = pages.select("dt", explode(page[RECORDS_KEY]).alias("record"))
    return elements.where(get_tagged_type(col("record")) == "object")


def _parse_landed_records(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    return lines.where(is_json_object(text)).select(
        "dt", tag_scalars(text).alias("record")
    )


def compare_with_raw(pages: DataFrame, raw_root: str) -> DataFrame:
    """Count source and landed records by field and JSON type for each successfully fetched day.

    ``n_distinct`` counts distinct landed strings or numeric literals, and is null for other types.
    Missing keys are not counted, but land as null. Lost values appear with ``n_landed`` 0.
    """
    attempt_by_day = get_first_successful_attempts(pages)
    group_keys = ["dt", "field_name", "json_type"]
    is_scalar = col("json_type").isin("string", "number")
    source_fields = _explode_known_fields(
        _parse_source_records(filter_pages_by_attempt(pages, attempt_by_day))
    )
    landed_fields = _explode_known_fields(
        _parse_landed_records(
            scan_raw_lines(pages.sparkSession, raw_root, attempt_by_day)
        )
    )
    landed_counts = landed_fields.groupBy(group_keys).agg(
        count("*").alias("n_landed"),
        count_distinct(when(is_scalar, col("value"))).alias("n_distinct"),
    )
    return (
        source_fields.groupBy(group_keys)
        .agg(count("*").alias("n_sent"))
        .join(landed_counts, group_keys, "full")
        .fillna(0)
        .withColumn("n_distinct", when(is_scalar, col("n_distinct")))
    )


def is_discrepancy() -> Column:
    """Flag :func:`compare_with_raw` rows with a count mismatch that missing keys cannot explain."""
    count_diff = col("n_landed") - col("n_sent")
    return when(col("json_type") == "null", count_diff < 0).otherwise(count_diff != 0)


def reconcile_api_with_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every day in ``api_pages`` and reconcile the written files with the source pages."""
    pages = read_table(spark, sf_dir, "api_pages")
    stores = Stores.scratch(spark)
    extract_days(pages, stores.raw)
    return compare_with_raw(pages, stores.raw)
