"""Helpers that format job output as flat product rows and daily summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfline.functions.text import join_tags
from shelfline.schemas import DIMENSIONS


def flatten_products(products: DataFrame) -> DataFrame:
    """Concatenate ``tags`` into a string and expand ``dimensions`` into top-level columns."""
    flattened = {
        "tags": [join_tags("tags").alias("tags")],
        "dimensions": [col("dimensions")[name].alias(name) for name in DIMENSIONS],
    }
    return products.select(
        [c for name in products.columns for c in flattened.get(name, [name])]
    )


def with_day_totals(
    days_df: DataFrame, df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Left join the named daily aggregates of ``df`` onto ``days_df``, filling nulls with 0."""
    daily_totals = df.groupBy("dt").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return days_df.join(daily_totals, "dt", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in aggregates}
    )
