"""Helpers for daily partitions. Result sizes depend on the number of days, not the number of rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.frames import small_frame
from shelfline.schemas import LONG, TEXT, struct_of


def distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct ``dt`` values in ascending order."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def rows_per_day(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``dt`` present, in ascending date order."""
    return dict(sorted(df.groupBy("dt").count().collect()))


def is_in_days(days: Iterable[str]) -> Column:
    """Return a predicate that matches ``dt`` against ``days``, enabling partition pruning."""
    return col("dt").isin(sorted(days))


def build_day_index(spark: SparkSession, days: Sequence[str]) -> DataFrame:
    """Return one row per day with ``dt``, its index ``day_no``, and the adjacent dates in ``days``."""
    padded = [None, *days, None]
    return small_frame(
        spark,
        [(day, n, padded[n], padded[n + 2]) for n, day in enumerate(days)],
        struct_of(dt=TEXT, day_no=LONG, prev_dt=TEXT, next_dt=TEXT),
    )
