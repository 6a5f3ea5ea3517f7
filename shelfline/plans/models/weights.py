"""Impute missing weights from volume, using a power law fitted for each category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from shelfline.functions.values import is_positive
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.snapshots import latest_rows
from shelfline.schemas import DIMENSIONS, MEASURES
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

MIN_DISTINCT_VOLUMES = 3


def estimate_weights(products: DataFrame) -> DataFrame:
    """Estimate the weight of each product that has a volume but no valid weight.

    The estimate is null unless the category's training rows have at least three distinct volumes.
    """
    width, height, depth = map(col, DIMENSIONS)
    products_with_volume = materialize(
        latest_rows(products, "category", *MEASURES)
        .where(is_positive(width) & is_positive(height) & is_positive(depth))
        .select("id", "category", "weight", (width * height * depth).alias("volume"))
    )
    has_weight = is_positive(col("weight"))
    log_weight = log("weight")
    log_volume = log("volume")
    coefficients = (
        products_with_volume.where(has_weight)
        .groupBy("category")
        .agg(
            count("*").alias("n_training"),
            count_distinct("volume").alias("n_volumes"),
            regr_slope(log_weight, log_volume).alias("slope"),
            regr_intercept(log_weight, log_volume).alias("intercept"),
        )
    )
    estimate = exp(col("intercept") + col("slope") * log_volume)
    return (
        LookupTable.store(coefficients, ["category"])
        .attach_to(products_with_volume.where(~has_weight), "left")
        .select(
            "id",
            "category",
            "volume",
            coalesce("n_training", lit(0)).alias("n_training"),
            when(col("n_volumes") >= MIN_DISTINCT_VOLUMES, estimate).alias(
                "estimated_weight"
            ),
        )
    )


def impute_missing_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated weights for the products of ``warehouse_products`` that lack one."""
    return estimate_weights(read_table(spark, sf_dir, "warehouse_products"))
