"""Predict a product's category from its title words and tags using naive Bayes.

The model is a table with one row per observed (token, category) pair, so neither the vocabulary
nor the set of categories has to fit in the memory of a single process.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    struct,
    transform,
)

from shelfline.functions.text import normalize_tags, word_set
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.models.novelty import flag_new_products
from shelfline.plans.snapshots import latest_rows
from shelfline.schemas import DEFAULT_CATEGORY
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

# Pseudocount added to each token, distributed across categories according to their priors.
_SMOOTHING = 4.0
# Sum terms as integer millionths so the result does not depend on the order of addition.
_FIXED_POINT_SCALE = 1e6


def _tokens() -> Column:
    tags = transform(normalize_tags("tags"), lambda tag: concat(lit("#"), tag))
    return concat(coalesce(word_set("title"), array()), coalesce(tags, array()))


def _fixed_point_sum(terms: Column) -> Column:
    return F.sum((terms * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier that falls back to the most frequent category if no token is known.

    ``weight`` is a token's log-likelihood ratio for a category versus one it never occurred in.
    """

    evidence: LookupTable
    n_examples: int
    largest_category: str | None
    largest_size: int | None

    @classmethod
    def fit(cls, products: DataFrame) -> Self:
        """Fit the model on one row per product, excluding those with the default category."""
        examples = products.where(col("category") != DEFAULT_CATEGORY)
        n_examples = examples.count()
        category_counts = examples.groupBy("category").agg(count("*").alias("size"))
        size_lookup = LookupTable.store(category_counts, ["category"])
        token_counts = (
            examples.select("category", explode(_tokens()).alias("token"))
            .groupBy("token", "category")
            .agg(count("*").alias("n"))
        )
        weight = log1p(col("n") / col("size") * n_examples / _SMOOTHING).alias("weight")
        token_weights = size_lookup.attach_to(token_counts).select(
            "token", "category", "size", weight
        )
        most_frequent = size_lookup.entries.orderBy(
            desc("size"), "category"
        ).first() or (None, None)
        return cls(
            LookupTable.store(token_weights, ["token"]), n_examples, *most_frequent
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Return ``predicted_category`` and its probability, ``confidence``, for each id."""
        fallback_df = products.select(
            "id",
            lit(self.largest_category).cast("string").alias("category"),
            lit(self.largest_size).cast("long").alias("size"),
            lit(0.0).alias("weight"),
        )
        tokens = products.select("id", explode(_tokens()).alias("token"))
        candidates = (
            self.evidence.attach_to(tokens)
            .select(fallback_df.columns)
            .union(fallback_df)
            .groupBy("id", "category", "size")
            .agg((log("size") + _fixed_point_sum(col("weight"))).alias("score"))
            .withColumn("top", F.max("score").over(Window.partitionBy("id")))
        )
        # Categories with no matching tokens are scored on their prior (category size) alone.
        unmatched_odds = (self.n_examples - F.sum("size")) * exp(-F.max("top"))
        normalizer = _fixed_point_sum(exp(col("score") - col("top"))) + unmatched_odds
        return candidates.groupBy("id").agg(
            F.max(struct("score", "category"))["category"].alias("predicted_category"),
            (1 / normalizer).alias("confidence"),
        )


def predict_categories(loaded_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Train on the loaded products and predict a category for each staged product."""
    training_df = materialize(latest_rows(loaded_df, "title", "category", "tags"))
    scoring_df = materialize(latest_rows(staged_df, "title", "category", "tags"))
    predictions = CategoryModel.fit(training_df).predict(scoring_df)
    return flag_new_products(scoring_df.select("id", "category"), training_df).join(
        predictions, "id"
    )


def predict_missing_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories for all of ``staged_products``, mainly to fill those defaulted to misc."""
    loaded_df = read_table(spark, sf_dir, "warehouse_products")
    return predict_categories(loaded_df, read_table(spark, sf_dir, "staged_products"))
