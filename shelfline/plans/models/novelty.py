"""Flag products that are absent from a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def flag_new_products(products: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``is_new``, true for ids absent from ``training_df``, which must have one row per id."""
    known_ids = training_df.select("id", lit(False).alias("is_new"))
    return products.join(known_ids, "id", "left").fillna(True, "is_new")
