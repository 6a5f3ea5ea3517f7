"""An exact Jaccard similarity self-join using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With tokens sorted by ascending frequency, the prefixes of two similar sets must overlap. Sets are
compared only if they share two prefix tokens, or one for large sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfline.frames import get_shuffle_partitions
from shelfline.operators.hot_keys import with_group_aggregates
from shelfline.scratch import materialize

# Sets up to this size are matched on token pairs, giving at most a few dozen signatures each.
_SMALL_SET_SIZE = 24
# Frequent signatures and large groups of identical sets are joined in buckets of about this size.
_PIECE_SIZE = 256


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator


def _assign_bucket(id_col: str, count_col: str) -> Column:
    return pmod(xxhash64(id_col), ceil(col(count_col) / _PIECE_SIZE))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(count_col) / _PIECE_SIZE) - 1))


def _join_buckets(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join with a fixed partition count so AQE cannot coalesce this fan-out join by input size."""
    n_partitions = get_shuffle_partitions(left)
    return left.repartition(n_partitions, *keys).join(
        right.repartition(n_partitions, *keys), keys
    )


def _build_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's signatures. ``reach`` bounds the overlap if no earlier token is shared."""
    tokens = token_sets.select("set_id", "block", explode("words").alias("word"))
    # collect_list is bounded here: it only reassembles the tokens of a single input set.
    sorted_sets = (
        with_group_aggregates(
            tokens, ["block", "word"], col("set_id"), n_sets=(F.sum, lit(1))
        )
        .groupBy("set_id", "block")
        .agg(sort_array(collect_list(struct("n_sets", "word"))).alias("words"))
        .withColumn("size", F.size("words").cast("long"))
    )
    size, position = col("size"), col("position")
    can_match_small_set = _meets_ratio(lit(_SMALL_SET_SIZE), threshold, size)
    first_tokens = concat(
        F.slice("words", 1, when(can_match_small_set, position).otherwise(0)),
        when(size > _SMALL_SET_SIZE, array("second")).otherwise(array()),
    )
    max_overlap = size - position + (col("first") != col("second")).cast("int")
    return (
        sorted_sets.select("*", posexplode("words").alias("position", "second"))
        .where(_meets_ratio(size - position + 1, threshold, size))
        .withColumn("first", explode(first_tokens))
        .where((col("first.n_sets") > 1) & _meets_ratio(max_overlap, threshold, size))
        .select(
            xxhash64("block", "first.word", "second.word").alias("signature"),
            "set_id",
            size,
            max_overlap.alias("reach"),
        )
    )


def _find_candidate_pairs(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that pass the prefix, size and positional filters."""
    overlap_ratio = threshold / (1 + threshold)
    can_be_smaller = _meets_ratio(col("reach"), 2 * overlap_ratio, col("size"))
    signatures = materialize(
        with_group_aggregates(
            materialize(_build_signatures(token_sets, threshold)),
            ["signature"],
            col("set_id"),
            n_all=(F.sum, lit(1)),
            n_smaller=(F.sum, can_be_smaller.cast("int")),
        ).where("n_all > 1 AND n_smaller > 0")
    )
    set_info = struct("size", "set_id", "reach")
    smaller_sets = signatures.where(can_be_smaller).select(
        "signature",
        _assign_bucket("set_id", "n_smaller").alias("piece"),
        set_info.alias("a"),
    )
    larger_sets = signatures.select(
        "signature", _explode_buckets("n_smaller").alias("piece"), set_info.alias("b")
    )
    return (
        _join_buckets(larger_sets, smaller_sets, ["signature", "piece"])
        .where("a < b AND a.set_id != b.set_id")
        .where(
            _meets_ratio(
                least("a.reach", "b.reach"), overlap_ratio, expr("a.size + b.size")
            )
        )
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )


def find_similar_pairs(
    items: DataFrame, id_col: str, block_col: str, tokens_col: str, threshold: float
) -> DataFrame:
    """Find item pairs with the same blocking key and a Jaccard similarity >= ``threshold``.

    Returns ``<id_col>_a`` (the lower id), ``<id_col>_b``, ``block_col`` and ``similarity``. Items
    with identical token sets are compared once and expanded to item pairs at the end. Items with
    no tokens or a null blocking key never match.
    """
    min_similarity = Fraction(str(threshold))
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")

    items = items.select(
        col(id_col).alias("item"),
        col(block_col).alias("block"),
        sort_array(array_distinct(tokens_col)).alias("words"),
    )
    members = materialize(
        with_group_aggregates(
            materialize(items).where(F.size("words") > 0),
            ["block", "words"],
            col("item"),
            set_id=(F.min, col("item")),
            n_members=(F.sum, lit(1)),
        )
    )
    token_sets = members.where("item = set_id")
    self_pairs = token_sets.where("n_members > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b"
    )

    def get_set_details(side: str) -> DataFrame:
        details = struct("block", "words", "n_members").alias(side)
        return token_sets.select(col("set_id").alias(f"set_{side}"), details)

    def get_bucketed_members(side: str) -> DataFrame:
        bucketed = members.select("set_id", _assign_bucket("item", "n_members"), "item")
        return bucketed.toDF(f"set_{side}", f"piece_{side}", f"item_{side}")

    intersection_size = F.size(array_intersect("a.words", "b.words")).cast("long")
    union_size = F.size("a.words") + F.size("b.words") - intersection_size
    set_pairs = (
        _find_candidate_pairs(token_sets, min_similarity)
        .unionByName(self_pairs)
        .join(get_set_details("a"), "set_a")
        .join(get_set_details("b"), "set_b")
        .where(_meets_ratio(intersection_size, min_similarity, union_size))
        .withColumn("piece_a", _explode_buckets("a.n_members"))
        .withColumn("piece_b", _explode_buckets("b.n_members"))
        .withColumns(
            {block_col: col("a.block"), "similarity": intersection_size / union_size}
        )
        .drop("a", "b")
    )
    pairs_with_item_a = set_pairs.join(get_bucketed_members("a"), ["set_a", "piece_a"])
    return (
        _join_buckets(
            pairs_with_item_a, get_bucketed_members("b"), ["set_b", "piece_b"]
        )
        .where("set_a != set_b OR item_a < item_b")
        .select(
            least("item_a", "item_b").alias(f"{id_col}_a"),
            greatest("item_a", "item_b").alias(f"{id_col}_b"),
            block_col,
            "similarity",
        )
    )
