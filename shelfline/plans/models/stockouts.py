"""Forecast stockouts within a week using logistic regression on stock history.

Each in-stock snapshot before the cutoff is a training example. Snapshots close to the cutoff have
a label window shorter than a week, so the horizon length is included as a feature. This makes
short histories usable and prevents data leakage from after the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from shelfline.dates import days_between
from shelfline.functions.values import to_epoch_day
from shelfline.operators.days import distinct_days
from shelfline.plans.snapshots import daily_rows
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

HORIZON_DAYS = 7

FEATURES = (
    "log_cover",
    "trusted_cover",
    "log_usual_sale",
    "log_stock",
    "log_horizon",
    "share_out",
)

# Smooth each product's sales rate with a prior of one unit per day, weighted as two observed days.
_PRIOR_UNITS_SOLD = 2.0
_PRIOR_DAYS = 2.0
_RIDGE = 1e-3
_MAX_ITERATIONS = 1000


def _build_training_examples(products: DataFrame, cutoff: str | None) -> DataFrame:
    """Build features and a label for every in-stock snapshot up to and including the cutoff."""
    day, stock = col("day"), col("stock")
    product_window = Window.partitionBy("id").orderBy("day")
    prev_stock = lag(stock).over(product_window)
    # Exclude out-of-stock intervals and restocks from the sales rate, since both mask demand.
    is_sales_interval = (prev_stock > 0) & (stock <= prev_stock)

    def cumsum(column: str) -> Column:
        return F.sum(column).over(product_window)

    # Unlike the sales rate, the mean of log sales is robust to a single incorrect stock count.
    log_sales = log1p(try_divide("sold", "watched"))
    days_to_cutoff = to_epoch_day(lit(cutoff)) - day
    horizon = when(days_to_cutoff.between(1, HORIZON_DAYS), days_to_cutoff).otherwise(
        HORIZON_DAYS
    )
    next_stockout_day = F.min(when(stock == 0, day)).over(
        product_window.rangeBetween(1, HORIZON_DAYS)
    )
    history = (
        daily_rows(products, "stock")
        .withColumn("day", to_epoch_day("dt"))
        .withColumns(
            {
                "sold": when(
                    is_sales_interval, (prev_stock - stock).cast("double")
                ).otherwise(0),
                "watched": when(
                    is_sales_interval, day - lag(day).over(product_window)
                ).otherwise(0),
            }
        )
        .withColumns(
            {
                "rate": (cumsum("sold") + _PRIOR_UNITS_SOLD)
                / (cumsum("watched") + _PRIOR_DAYS),
                "trust": cumsum("watched") / (cumsum("watched") + _PRIOR_DAYS),
                "log_usual_sale": coalesce(
                    avg(log_sales).over(product_window), log1p(lit(1))
                ),
                "share_out": avg((stock == 0).cast("double")).over(product_window),
                "ran_out": (next_stockout_day <= day + horizon).eqNullSafe(True),
            }
        )
    )
    log_cover = log(stock / (col("rate") * horizon))
    return history.where((days_to_cutoff >= 0) & (stock > 0)).select(
        "id",
        "dt",
        stock,
        "ran_out",
        log_cover.alias("log_cover"),
        (log_cover * col("trust")).alias("trusted_cover"),
        log(stock).alias("log_stock"),
        log(horizon).alias("log_horizon"),
        "log_usual_sale",
        "share_out",
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return the stockout probability as an expression over the features."""
    n_examples, n_stockouts = examples.agg(count("*"), count_if("ran_out")).first()
    if n_stockouts in (0, n_examples):
        # With fewer than two label classes, fall back to the Laplace-smoothed base rate.
        return lit((n_stockouts + 1) / (n_examples + 2))
    labelled = examples.withColumn("label", col("ran_out").cast("double"))
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=_RIDGE, maxIter=_MAX_ITERATIONS).fit(training)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the risk model did not converge in {_MAX_ITERATIONS} iterations"
        )
    weights = zip(model.coefficients.toArray().tolist(), FEATURES, strict=True)
    log_odds = model.intercept + sum(weight * col(name) for weight, name in weights)
    return 1 / (1 + exp(-log_odds))


def forecast_stockout_risk(products: DataFrame, cutoff: str | None) -> DataFrame:
    """Return predicted ``risk`` and actual ``ran_out`` for each product in stock on ``cutoff``."""
    examples = materialize(_build_training_examples(products, cutoff))
    risk = _fit_risk_model(examples.where(col("dt") < cutoff))
    return examples.where(col("dt") == cutoff).select(
        "id", col("dt").alias("cutoff_dt"), "stock", "ran_out", risk.alias("risk")
    )


def backtest_last_week(products: DataFrame) -> DataFrame:
    """Backtest from the latest day with a full week after it. Return no rows if there is none."""
    days = distinct_days(products)
    eligible_cutoffs = [
        day for day in days if days_between(day, days[-1]) >= HORIZON_DAYS
    ]
    return forecast_stockout_risk(products, max(eligible_cutoffs, default=None))


def forecast_stockouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the last week of ``warehouse_products`` and set the outcome beside each risk."""
    return backtest_last_week(read_table(spark, sf_dir, "warehouse_products"))
