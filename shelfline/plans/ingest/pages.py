"""Validate API pages and parse them into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shelfline.frames import lower_names
from shelfline.functions.json_text import (
    is_json_object,
    parse_object,
    quote_numbers,
    tag_scalars,
)
from shelfline.schemas import API_RECORD, TEXT, select_fields, struct_of

RECORDS_KEY = "products"


def is_http_ok() -> Column:
    """Check whether the response has HTTP status 200."""
    return col("http_status").eqNullSafe(200)


def is_valid_page() -> Column:
    """Whether a request came back with status 200 and one valid JSON object."""
    return is_http_ok() & is_json_object(col("body"))


def page_schema(record_schema: StructType, field: str = RECORDS_KEY) -> StructType:
    """Build the schema of a page with an array of records under ``field``."""
    return struct_of(**{field: ArrayType(record_schema)})


def with_page_size(pages: DataFrame) -> DataFrame:
    """Add ``page_size``: the records array's length, 0 if it is missing, null for invalid pages."""
    page = when(
        is_http_ok(),
        parse_object(col("body"), page_schema(select_fields(API_RECORD, "id"))),
    )
    n_records = coalesce(array_size(col("_page")[RECORDS_KEY]), lit(0))
    return (
        pages.select("*", explode(array(page)).alias("_page"))
        .withColumn("page_size", when(col("_page").isNotNull(), n_records))
        .drop("_page")
    )


def _parse_page_records(
    body: Column, record_schema: StructType, field: str = RECORDS_KEY
) -> Column:
    page = coalesce(
        parse_object(body, page_schema(record_schema, field)),
        raise_error("a page's body is not one valid JSON object"),
    )
    return page[field]


def explode_tagged_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with ``dt`` and each known key's tagged value.

    Unlike :func:`unnest_pages`, this preserves values of any JSON type along with their type.
    """
    string_schema = struct_of(**dict.fromkeys(API_RECORD.names, TEXT))
    record = explode(_parse_page_records(tag_scalars(col("body")), string_schema))
    records = pages.select("dt", record.alias("record")).where(
        col("record").isNotNull()
    )
    return records.select("dt", "record.*")


def unnest_pages(
    pages: DataFrame,
    keep: Sequence[str] = (),
    field: str = RECORDS_KEY,
    record_schema: StructType = API_RECORD,
) -> DataFrame:
    """Explode the ``field`` array of each ``body`` into one row per object, keeping duplicates.

    Rows contain the page's ``keep`` columns, a 1-based ``record_no`` and the ``record_schema``
    fields with lowercase names. Numbers keep their original formatting. Pages without the array
    yield no rows. A body that is not one JSON object fails the job to prevent silent data loss.
    """
    records = _parse_page_records(quote_numbers(col("body")), record_schema, field)
    return (
        pages.select(*keep, posexplode(records).alias("position", "record"))
        .where(col("record").isNotNull())
        .select(*keep, (col("position") + 1).alias("record_no"), "record.*")
        .transform(lower_names)
    )
