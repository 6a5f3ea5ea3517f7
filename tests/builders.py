"""Test data builders. Each row builder returns a valid row with optional field overrides."""

import gzip
import json
from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.schemas import API_PAGE, ARCHIVED_RECORD, CLEAN_PRODUCT, RAW_LINE

DAY_1, DAY_2, DAY_3, DAY_4 = (f"2025-01-0{n}" for n in range(1, 5))
NOON = datetime(2025, 1, 1, 12)

_sequence_counter = count(1)


def item(id=1, **changes) -> dict:
    """Build a product record as returned by the API."""
    return {
        "id": id,
        "title": "Desk lamp",
        "category": "lights",
        "brand": "Lumo",
        "price": 19.5,
        "rating": 4.5,
        "stock": 7,
        "tags": ["home", "light"],
        "warrantyInformation": "1 year",
        "shippingInformation": "Ships in 2 days",
        "weight": 2,
        "dimensions": {"width": 1.5, "height": 2, "depth": 3},
    } | changes


def page(*items, **changes) -> dict:
    return {
        "request_id": next(_sequence_counter),
        "dt": DAY_1,
        "attempt": 1,
        "page_skip": 0,
        "page_limit": 100,
        "fetched_at": NOON,
        "elapsed_ms": 10,
        "http_status": 200,
        "body": json.dumps({"products": items}),
    } | changes


def line(text: str | dict, **changes) -> dict:
    return {
        "file_path": "chunk-0.json.gz",
        "line_no": next(_sequence_counter),
        "dt": DAY_1,
        "landed_at": NOON,
        "line_text": text if isinstance(text, str) else json.dumps(text),
    } | changes


def record(id="1", **changes) -> dict:
    """Build a raw archive record."""
    string_fields = {
        "id": id,
        "price": "19.5",
        "rating": "4.5",
        "stock": "7",
        "weight": "2",
    }
    string_fields["dimensions"] = {"width": "1.5", "height": "2", "depth": "3"}
    lineage = {
        "created_at": DAY_1,
        "source": "catalog_api",
        "dt": DAY_1,
        "landed_at": NOON,
    }
    return (
        {name.lower(): value for name, value in item().items()}
        | string_fields
        | lineage
        | changes
    )


def product(id=1, **changes) -> dict:
    """Build a clean zone or warehouse row."""
    typed_fields = {"id": id, "price": 19.5, "rating": 4.5, "stock": 7, "weight": 2.0}
    typed_fields |= {"width": 1.5, "height": 2.0, "depth": 3.0}
    typed_fields |= {"created_at": date(2025, 1, 1), "is_price_reasonable": True}
    row = record() | typed_fields | changes
    return {name: row[name] for name in CLEAN_PRODUCT.names}


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def pages(spark, *rows) -> DataFrame:
    return make_df(spark, rows, API_PAGE)


def make_raw_lines_df(spark, *rows) -> DataFrame:
    return make_df(spark, rows, RAW_LINE)


def make_records_df(spark, *rows) -> DataFrame:
    return make_df(spark, rows, ARCHIVED_RECORD)


def products(spark, *rows) -> DataFrame:
    return make_df(spark, rows, CLEAN_PRODUCT)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def list_data_files(root: str, day: str = "*") -> list[Path]:
    return sorted(local_path(root).glob(f"dt={day}/part-*"))


def read_stored_lines(root: str, day: str = "*") -> list[str]:
    """Read a raw zone without Spark and return its lines, sorted."""
    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in list_data_files(root, day)
    ]
    return sorted(text for content in contents for text in content.split("\n")[:-1])
