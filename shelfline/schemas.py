"""Schemas for each stage of the product pipeline, from the API to the warehouse."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
UTC_TIME = TimestampNTZType()


def struct_of(*fields: StructField, **more: DataType) -> StructType:
    """Build a struct from ``fields``, followed by a nullable field for each keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in more.items())]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


SOURCE_NAME = "catalog_api"
DEFAULT_BRAND = "Unknown"
DEFAULT_CATEGORY = "misc"
MAX_PRICE = 1_000_000

DIMENSIONS = ("width", "height", "depth")
MEASURES = ("weight", *DIMENSIONS)

# Numeric fields stay strings until cleaning: the API sends them unquoted, quoted or malformed.
API_RECORD = struct_of(
    id=TEXT,
    title=TEXT,
    category=TEXT,
    brand=TEXT,
    price=TEXT,
    rating=TEXT,
    stock=TEXT,
    tags=ArrayType(TEXT),
    warrantyInformation=TEXT,
    shippingInformation=TEXT,
    weight=TEXT,
    dimensions=struct_of(width=TEXT, height=TEXT, depth=TEXT),
)

RAW_RECORD = struct_of(*API_RECORD, created_at=TEXT, source=TEXT)

# The 18 columns of the clean zone and of the warehouse table, in table order.
CLEAN_PRODUCT = struct_of(
    id=LONG,
    title=TEXT,
    category=TEXT,
    brand=TEXT,
    price=DOUBLE,
    rating=DOUBLE,
    stock=LONG,
    tags=ArrayType(TEXT),
    warrantyinformation=TEXT,
    shippinginformation=TEXT,
    weight=DOUBLE,
    width=DOUBLE,
    height=DOUBLE,
    depth=DOUBLE,
    created_at=DATE,
    source=TEXT,
    dt=TEXT,
    is_price_reasonable=BOOLEAN,
)

API_PAGE = struct_of(
    request_id=LONG,
    dt=TEXT,
    attempt=INT,
    page_skip=LONG,
    page_limit=INT,
    fetched_at=UTC_TIME,
    elapsed_ms=INT,
    http_status=INT,
    body=TEXT,
)

RAW_LINE = struct_of(
    file_path=TEXT, line_no=LONG, dt=TEXT, landed_at=UTC_TIME, line_text=TEXT
)

# JSON keys are camel case; table columns are lower case.
ARCHIVED_RECORD = struct_of(
    *(StructField(field.name.lower(), field.dataType) for field in RAW_RECORD),
    dt=TEXT,
    landed_at=UTC_TIME,
)

QUALITY_RULE = struct_of(
    rule_id=LONG,
    suite_name=TEXT,
    check_kind=TEXT,
    column_name=TEXT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    regex_text=TEXT,
)
