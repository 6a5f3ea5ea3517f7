"""Tag co-occurrence report for products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from shelfline.frames import get_shuffle_partitions
from shelfline.functions.text import normalize_tags
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.snapshots import latest_rows
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

MIN_PRODUCTS = 2

_TILE_SIZE = 64


def _count_pairs(tag_lists: DataFrame) -> DataFrame:
    """Sum ``weight`` for each tag pair ``a < b`` in the sorted ``tags`` arrays.

    Long arrays are split into tiles, and tile pairs are repartitioned across tasks to avoid skew.
    """
    n_tags = size("tags")
    tile_pairs = (
        tag_lists.withColumn(
            "from_a", explode(sequence(lit(1), n_tags, lit(_TILE_SIZE)))
        )
        .withColumn("from_b", explode(sequence("from_a", n_tags, lit(_TILE_SIZE))))
        .select(
            F.slice("tags", "from_a", _TILE_SIZE).alias("tile_a"),
            F.slice("tags", "from_b", _TILE_SIZE).alias("tile_b"),
            "weight",
        )
    )
    return (
        tile_pairs.repartition(get_shuffle_partitions(tile_pairs), "tile_a", "tile_b")
        .select(explode("tile_a").alias("a"), "tile_b", "weight")
        .select("a", explode("tile_b").alias("b"), "weight")
        .where("a.tag < b.tag")
        .selectExpr(
            "a.tag AS tag_a", "b.tag AS tag_b", "a.n AS n_a", "b.n AS n_b", "weight"
        )
        .groupBy("tag_a", "tag_b", "n_a", "n_b")
        .agg(F.sum("weight").alias("n_both"))
    )


def find_cooccurring_tags(
    products: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Return the tag pairs shared by at least ``min_products`` products, with their lift.

    Uses each product's latest row. Infrequent tags are pruned and identical tag lists are
    aggregated before pairs are generated.
    """
    product_tags = materialize(
        latest_rows(products, "tags").select("id", normalize_tags("tags").alias("tags"))
    )
    exploded_tags = product_tags.select("id", explode("tags").alias("tag"))
    frequent_tags = (
        exploded_tags.groupBy("tag")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_products)
    )
    # collect_list is bounded: each array is rebuilt from a subset of one product's original tags.
    tag_lists = (
        LookupTable.store(frequent_tags, ["tag"])
        .attach_to(exploded_tags)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("tag", "n"))).alias("tags"))
        .where(size("tags") > 1)
        .groupBy("tags")
        .agg(count("*").alias("weight"))
    )
    lift = col("n_both") / col("n_a") / col("n_b") * product_tags.count()
    return (
        _count_pairs(tag_lists)
        .where(col("n_both") >= min_products)
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def tag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tags that go together in ``warehouse_products``."""
    return find_cooccurring_tags(read_table(spark, sf_dir, "warehouse_products"))
