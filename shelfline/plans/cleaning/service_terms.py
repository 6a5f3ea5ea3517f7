"""Parse the free-text warranty and shipping fields into months and days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from shelfline.plans.snapshots import latest_rows
from shelfline.sources.tables import read_table

_WARRANTY_PATTERN = r"(?i)(?<![0-9])([0-9]{1,4})[ -](?:month|(year))"
_SHIPPING_PATTERN = r"(?i)(?<![0-9])([0-9]{1,4})(?:-([0-9]{1,4}))?[ -](?:day|(week))"


def _extract_group(text: Column, pattern: str, index: int) -> Column:
    """Extract a capture group from the first regex match, or null if it captured nothing."""
    return nullif(regexp_extract(text, pattern, index), lit(""))


def warranty_months(text: Column) -> Column:
    """Parse the first month or year duration into months, falling back to 0 for "no cover"."""
    multiplier = when(
        _extract_group(text, _WARRANTY_PATTERN, 2).isNotNull(), 12
    ).otherwise(1)
    months = _extract_group(text, _WARRANTY_PATTERN, 1).cast("int") * multiplier
    return coalesce(months, when(text.rlike("(?i)no cover"), 0))


def parse_shipping_days(text: Column) -> tuple[Column, Column]:
    """Parse the first day or week duration, such as "2-4 days" or "1 week", to (min, max) days."""
    multiplier = when(
        _extract_group(text, _SHIPPING_PATTERN, 3).isNotNull(), 7
    ).otherwise(1)
    lower, upper = (
        _extract_group(text, _SHIPPING_PATTERN, index).cast("int") for index in (1, 2)
    )
    return lower * multiplier, coalesce(upper, lower) * multiplier


def get_latest_service_terms(products: DataFrame) -> DataFrame:
    """Return each product's latest warranty in months and shipping time in days."""
    min_days, max_days = parse_shipping_days(col("shippinginformation"))
    return latest_rows(products, "warrantyinformation", "shippinginformation").select(
        "id",
        warranty_months(col("warrantyinformation")).alias("warranty_months"),
        min_days.alias("min_ship_days"),
        max_days.alias("max_ship_days"),
    )


def parse_service_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The service terms of every product in ``warehouse_products``, as numbers."""
    return get_latest_service_terms(read_table(spark, sf_dir, "warehouse_products"))
