"""Daily column and load volume profiles, for detecting anomalies that static thresholds miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    median,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from shelfline.dates import date_range
from shelfline.frames import small_frame
from shelfline.functions.values import is_finite
from shelfline.operators.days import distinct_days
from shelfline.schemas import BOOLEAN, MEASURES, TEXT, struct_of
from shelfline.sources.tables import read_table

PROFILED_NUMERIC_COLUMNS = ("price", "rating", "stock", *MEASURES)
PROFILED_TEXT_COLUMNS = (
    "title",
    "category",
    "brand",
    "warrantyinformation",
    "shippinginformation",
)

VOLUME_BASELINE_DAYS = 7


def _to_profile_value(name: str, dtype: DataType) -> Column:
    """Build a struct with ``number`` for summary statistics and ``text`` for exact distinct counts.

    ``text`` is only populated where ``number`` is lossy: strings and very large integers.
    """
    value = col(name)
    if isinstance(dtype, StringType):
        number, text = length(value), value
    elif isinstance(dtype, IntegralType):
        number = value
        text = when(~value.between(-(2**53), 2**53), value)
    else:
        number = when(is_finite(value), value)
        text = lit(None)
    return struct(
        lit(name).alias("column_name"),
        number.cast("double").alias("number"),
        coalesce(text.cast("string"), lit("")).alias("text"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing and exact distinct counts, min, max, mean and stddev per day and column.

    Strings are summarised by length. NaN and infinite values count as missing.
    """
    profile_values = array(
        *(_to_profile_value(name, df.schema[name].dataType) for name in columns)
    )
    return (
        df.select("dt", inline(profile_values))
        .groupBy("dt", "column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("number").isNull()).alias("n_missing"),
            count_distinct("number", "text").alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
            stddev_pop("number").alias("stddev_value"),
        )
    )


def _build_baseline_day_pairs(
    spark: SparkSession, loaded_days: Sequence[str]
) -> DataFrame:
    """Pair each calendar day with itself and with the most recent loaded days before it."""
    pairs = []
    prior_days = []
    loaded_day_set = set(loaded_days)
    for day in date_range(loaded_days[0], loaded_days[-1]) if loaded_days else []:
        pairs += [
            (day, other, other == day)
            for other in (*prior_days[-VOLUME_BASELINE_DAYS:], day)
        ]
        if day in loaded_day_set:
            prior_days.append(day)
    return small_frame(spark, pairs, struct_of(day=TEXT, dt=TEXT, is_own=BOOLEAN))


def classify_daily_volumes(products: DataFrame) -> DataFrame:
    """Classify each calendar day as ``missing``, ``short``, ``repeated`` or ``ok``.

    The baseline is the median distinct id count of the most recent loaded days before it.
    """
    volumes = products.groupBy("dt").agg(
        count("*").alias("n_rows"), count_distinct("id").alias("n_ids")
    )
    day_pairs = _build_baseline_day_pairs(
        products.sparkSession, distinct_days(products)
    )

    def get_current_day_count(name: str) -> Column:
        return coalesce(F.max(when(col("is_own"), col(name))), lit(0)).alias(name)

    baseline_id_count = median(when(~col("is_own"), col("n_ids"))).alias("usual_ids")
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_ids") < col("usual_ids") / 2, "short")
        .when(col("n_rows") > col("n_ids"), "repeated")
        .otherwise("ok")
    )
    return (
        day_pairs.join(volumes, "dt", "left")
        .groupBy(col("day").alias("dt"))
        .agg(
            get_current_day_count("n_rows"),
            get_current_day_count("n_ids"),
            baseline_id_count,
        )
        .withColumn("status", status)
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the numeric and text columns of ``staged_products`` for each day."""
    staged = read_table(spark, sf_dir, "staged_products")
    return profile_columns(staged, PROFILED_NUMERIC_COLUMNS + PROFILED_TEXT_COLUMNS)


def batch_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the missing, short and doubly loaded days of ``warehouse_products``."""
    return classify_daily_volumes(read_table(spark, sf_dir, "warehouse_products"))
