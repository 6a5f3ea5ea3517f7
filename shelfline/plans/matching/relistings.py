"""Group products relisted under different ids, which deduplication by id does not detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, inline, lit, struct, when

from shelfline.functions.text import title_key
from shelfline.functions.values import is_positive
from shelfline.operators.components import connected_components
from shelfline.operators.hot_keys import with_group_aggregates
from shelfline.schemas import MEASURES
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table


def _build_match_keys(listings: DataFrame) -> DataFrame:
    """Return each listing's title key and category-plus-measures key as rows with a common schema.

    Title keys use zeros for the measures. Valid measures are positive, so key types never collide.
    """
    normalized_title = title_key("title")
    title_match_key = struct(
        normalized_title.alias("text"), *(lit(0.0).alias(name) for name in MEASURES)
    )
    measures_match_key = struct(col("category").alias("text"), *MEASURES)
    has_measures = forall(array(*MEASURES), is_positive)
    match_keys = array(
        when(normalized_title != "", title_match_key),
        when(has_measures, measures_match_key),
    )
    return listings.select("id", inline(match_keys)).where("text IS NOT NULL")


def group_relistings(products: DataFrame) -> DataFrame:
    """Group ids transitively by match key; return each id with its group's minimum id and size."""
    listings = materialize(
        products.select("id", "title", "category", *MEASURES).distinct()
    )
    # Link each id to the minimum id with the same match key to avoid generating all pairs.
    edges = with_group_aggregates(
        _build_match_keys(listings),
        ["text", *MEASURES],
        col("id"),
        least=(F.min, col("id")),
    )
    components = connected_components(edges, "id", "least").toDF("id", "group_id")
    members = (
        listings.select("id", col("id").alias("group_id"))
        .unionByName(components)
        .groupBy("id")
        .agg(F.min("group_id").alias("group_id"))
    )
    members_with_size = with_group_aggregates(
        members, ["group_id"], col("id"), group_size=(F.sum, lit(1))
    )
    return members_with_size.select("id", "group_id", "group_size")


def relisted_product_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every id in ``warehouse_products``."""
    return group_relistings(read_table(spark, sf_dir, "warehouse_products"))
