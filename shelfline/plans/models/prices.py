"""Estimate a product's expected price from its category, size and brand.

Log price is modelled as a category baseline, plus a linear regression on log measures centered by
category, plus a brand premium. Medians and clipped residuals make the model robust to outliers,
such as prices that are off by a factor of 100.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from shelfline.functions.text import brand_key
from shelfline.functions.values import clamp, is_positive
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.models.novelty import flag_new_products
from shelfline.plans.snapshots import latest_rows
from shelfline.schemas import MEASURES
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

ATTRIBUTES = ("category", "brand", *MEASURES)
SUSPICIOUS_FACTOR = 5

# Pseudocount that shrinks each category and brand estimate toward the overall average.
_SHRINKAGE = 1.0
_MAX_RESIDUAL = 1.5
_RIDGE = 0.01
_MEDIAN_ACCURACY = 200
# Bound on the log price that prevents overflow or underflow in exp().
_MAX_LOG_PRICE = 700.0


def _safe_log(col_name: str) -> Column:
    return when(is_positive(col(col_name)), log(col_name))


def _center_by_category(
    products: DataFrame, categories: LookupTable, global_means: Row
) -> DataFrame:
    """Add the category baseline as ``level`` and center each log measure on its category mean."""

    def get_baseline(name: str) -> Column:
        return coalesce(f"usual_{name}", lit(global_means[name]), lit(0.0))

    centered_measures = {
        name: coalesce(_safe_log(name) - get_baseline(name), lit(0.0))
        for name in MEASURES
    }
    return categories.attach_to(products, "left").withColumns(
        {
            "level": get_baseline("price"),
            "brand_key": brand_key("brand"),
            **centered_measures,
        }
    )


def _size_effect(slopes: Sequence[float]) -> Column:
    return sum(slope * col(name) for slope, name in zip(slopes, MEASURES, strict=True))


def _residual(predicted_log_price: Column) -> Column:
    return clamp(log("price") - predicted_log_price, -_MAX_RESIDUAL, _MAX_RESIDUAL)


def _fit_slopes(examples: DataFrame) -> list[float]:
    labelled_df = examples.withColumn("label", _residual(col("level")))
    training_df = VectorAssembler(
        inputCols=list(MEASURES), outputCol="features"
    ).transform(labelled_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(training_df)
    return model.coefficients.toArray().tolist()


@dataclass(frozen=True)
class PriceModel:
    """Log-price model with category and brand effects in tables and a few scalars on the driver."""

    overall: Row
    categories: LookupTable
    slopes: Sequence[float]
    brands: LookupTable

    @classmethod
    def fit(cls, products: DataFrame) -> Self:
        """Fit the model on one row per product, excluding those without a positive price."""
        examples = products.where(is_positive(col("price")))
        global_means = examples.agg(
            *(avg(_safe_log(c)).alias(c) for c in ("price", *MEASURES))
        ).first()

        n = count("*")
        median = percentile_approx(log("price"), 0.5, _MEDIAN_ACCURACY)
        baseline = (n * median + _SHRINKAGE * lit(global_means.price)) / (
            n + _SHRINKAGE
        )
        category_baselines = examples.groupBy("category").agg(
            baseline.alias("usual_price"),
            *(avg(_safe_log(c)).alias(f"usual_{c}") for c in MEASURES),
        )
        categories = LookupTable.store(category_baselines, ["category"])

        examples = _center_by_category(examples, categories, global_means)
        slopes = (
            [0.0] * len(MEASURES)
            if global_means.price is None
            else _fit_slopes(examples)
        )
        premium = F.sum(_residual(col("level") + _size_effect(slopes))) / (
            n + _SHRINKAGE
        )
        brand_premiums = examples.groupBy("brand_key").agg(premium.alias("premium"))
        return cls(
            global_means,
            categories,
            slopes,
            LookupTable.store(brand_premiums, ["brand_key"]),
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``expected_price``, treating missing, invalid or unseen attributes as average."""
        features_df = products.withColumn("product", struct("*"))
        features_df = _center_by_category(features_df, self.categories, self.overall)
        log_price = (
            col("level") + _size_effect(self.slopes) + coalesce("premium", lit(0.0))
        )
        expected_price = exp(clamp(log_price, -_MAX_LOG_PRICE, _MAX_LOG_PRICE))
        return self.brands.attach_to(features_df, "left").select(
            "product.*", expected_price.alias("expected_price")
        )


def flag_suspicious_prices(loaded_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Train on the loaded products and flag staged prices over 5x above or below the prediction."""
    training_df = materialize(latest_rows(loaded_df, "price", *ATTRIBUTES))
    scoring_df = flag_new_products(
        latest_rows(staged_df, "price", *ATTRIBUTES), training_df
    )
    price = col("price")
    expected_price = col("expected_price")
    is_plausible = price.between(
        expected_price / SUSPICIOUS_FACTOR, expected_price * SUSPICIOUS_FACTOR
    )
    return (
        PriceModel.fit(training_df)
        .predict(scoring_df)
        .select(
            "id",
            "price",
            "is_new",
            expected_price,
            (~is_plausible).alias("is_suspicious"),
        )
    )


def expected_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected price and an outlier flag for each product in ``staged_products``."""
    loaded_df = read_table(spark, sf_dir, "warehouse_products")
    return flag_suspicious_prices(
        loaded_df, read_table(spark, sf_dir, "staged_products")
    )
