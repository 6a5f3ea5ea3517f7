"""Shuffle-free transformations: project, add metadata, flatten, cast, fill nulls, filter and flag."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, StringType, StructType

from shelfline.dates import resolve_batch_date
from shelfline.functions.raw_values import PARSERS


def project_fields(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select only the fields in ``schema``, matched case-insensitively. Missing fields become null."""
    columns_by_name = {name.lower(): rows[f"`{name}`"] for name in rows.columns}
    return rows.select(
        [
            columns_by_name.get(
                field.name.lower(), lit(None).cast(field.dataType)
            ).alias(field.name)
            for field in schema
        ]
    )


def _batch_date_column(batch_date: str | Column | None) -> Column:
    return (
        batch_date
        if isinstance(batch_date, Column)
        else lit(resolve_batch_date(batch_date))
    )


def add_lineage_columns(
    rows: DataFrame, batch_date: str | Column | None, source: str
) -> DataFrame:
    """Add the ``created_at`` (batch date) and ``source`` lineage columns."""
    return rows.withColumns(
        {"created_at": _batch_date_column(batch_date), "source": lit(source)}
    )


def add_partition_column(
    rows: DataFrame, batch_date: str | Column | None = None
) -> DataFrame:
    """Set ``dt`` to the batch date, which defaults to today in UTC."""
    return rows.withColumn("dt", _batch_date_column(batch_date))


def _cast_value(value: Column, source_type: DataType, target_type: str) -> Column:
    if isinstance(source_type, StringType) and target_type in PARSERS:
        return PARSERS[target_type](value)
    return value.try_cast(target_type)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Values that cannot be converted become null."""
    schema = rows.schema
    return rows.withColumns(
        {
            name: _cast_value(col(name), schema[name].dataType, dtype)
            for name, dtype in types.items()
        }
    )


def parse_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ``YYYY-MM-DD`` strings as dates. Invalid values become null."""
    return cast_columns(rows, dict.fromkeys(columns, "date"))


def flatten_struct(
    rows: DataFrame, column: str, fields: Iterable[str], dtype: str
) -> DataFrame:
    """Replace a struct column with the selected ``fields``, cast to ``dtype``.

    Missing fields become null. If the column is missing or is not a struct, all fields are null.
    """
    column_type = rows.schema[column].dataType if column in rows.columns else None
    field_types = (
        {f.name: f.dataType for f in column_type}
        if isinstance(column_type, StructType)
        else {}
    )

    def extract_field(name: str) -> Column:
        if name not in field_types:
            return lit(None).cast(dtype)
        return _cast_value(col(column)[name], field_types[name], dtype)

    return rows.withColumns({name: extract_field(name) for name in fields}).drop(column)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with each column's default. Empty strings are left unchanged."""
    return rows.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def all_non_negative(values: Iterable[Column]) -> Column:
    """Return a predicate that is true when no value is null or negative. NaN compares as positive."""
    condition = lit(True)
    for value in values:
        condition &= value.isNotNull() & (value >= 0)
    return condition


def filter_non_negative(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or negative."""
    return rows.where(all_non_negative(map(col, columns)))


def flag_threshold(rows: DataFrame, column: str, limit: float, name: str) -> DataFrame:
    """Add a boolean column ``name`` for ``column <= limit`` (false for NaN). No rows are dropped."""
    return rows.withColumn(name, col(column) <= limit)
