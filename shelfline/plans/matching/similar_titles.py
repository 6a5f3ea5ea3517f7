"""Find candidate duplicate listings by title similarity within each brand."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.text import word_set
from shelfline.operators.similarity import find_similar_pairs
from shelfline.plans.snapshots import latest_rows
from shelfline.sources.tables import read_table

MIN_SIMILARITY = 0.7


def find_similar_listings(
    products: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return same-brand id pairs whose latest titles meet the word-level Jaccard threshold."""
    listings = latest_rows(products, "title", "brand").withColumn(
        "words", word_set("title")
    )
    return find_similar_pairs(listings, "id", "brand", "words", min_similarity)


def similar_listing_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate listings of ``warehouse_products``, with their exact similarity."""
    return find_similar_listings(read_table(spark, sf_dir, "warehouse_products"))
