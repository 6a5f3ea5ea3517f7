"""Find maximal repeats with a word-level suffix tree, partitioned into subtrees that fit in memory."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring_index,
    unhex,
    when,
)

from shelfline.frames import get_shuffle_partitions
from shelfline.llm.batches import GROUPS_PER_TASK
from shelfline.llm.documents import DOC_KEY
from shelfline.llm.prefix_groups import with_suffix_groups
from shelfline.llm.shared_stretches import find_shared_spans
from shelfline.llm.words import Words
from shelfline.operators.hot_keys import with_group_aggregates
from shelfline.scratch import materialize, materialize_and_release

_LEAF_COLUMNS = (*DOC_KEY, "start", "word_before", "path")
_REPEAT_SCHEMA = (
    "doc_id long, text_hash long, start int, n_words int, first_doc_id long"
)

# Use enough passes to keep the path data shuffled per pass within this multiple of the corpus size.
_SHUFFLE_PER_PASS = 1.5

# Subtrees larger than the average task workload are also split, but only above this size.
_SMALL_SUBTREE_SIZE = 2048


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Suffix tree settings: repeats need ``min_words``, and paths extend ``lookahead`` words further.

    ``max_suffixes`` is the maximum number of leaves per subtree and the average number per group.
    """

    min_words: int = 13
    lookahead: int = 3
    max_suffixes: int = 50_000

    @property
    def depth(self) -> int:
        """The length, in words, at which paths are truncated."""
        return self.min_words + self.lookahead


class Subtrees:
    """Suffix subtrees stored as a suffix array and a longest common prefix (LCP) array.

    An internal node at a given depth is a run of adjacent leaves with an LCP of at least that depth.
    """

    def __init__(self, paths: pa.Array, depth: int):
        words = Words.of(pc.split_pattern(paths, " "))
        symbols = np.full((len(paths), depth + 1), -1, dtype=np.int32)
        symbols[words.rows, words.positions()] = words.codes
        self.leaves = np.argsort(symbols.view(f"V{symbols.strides[0]}").ravel())
        sorted_symbols = symbols[self.leaves]
        mismatches = (sorted_symbols[1:] != sorted_symbols[:-1]) | (
            sorted_symbols[1:] < 0
        )
        self.branch_depths = np.concatenate([[0], mismatches.argmax(axis=1)])

    def over_nodes(
        self, depth: int, reducer: np.ufunc, values: np.ndarray
    ) -> np.ndarray:
        """For each leaf, aggregate ``values`` over all leaves under its ancestor at ``depth``."""
        is_node_start = self.branch_depths < depth
        return reducer.reduceat(values, np.flatnonzero(is_node_start))[
            np.cumsum(is_node_start) - 1
        ]


def _find_group_repeats(suffixes: pa.Table, config: SuffixTreeConfig) -> pa.Table:
    """Find repeats using the deepest ancestor each leaf shares with a leaf of an earlier document."""
    trees = Subtrees(suffixes["path"].combine_chunks(), config.depth)
    leaves = suffixes.select([*DOC_KEY, "start", "word_before"]).take(trees.leaves)
    doc_ids = leaves["doc_id"].to_numpy()
    prev_codes = leaves["word_before"].combine_chunks().dictionary_encode().indices
    prev_codes = prev_codes.fill_null(-1).to_numpy()

    n_words = np.zeros(len(doc_ids), dtype=np.int32)
    first_ids = doc_ids.copy()
    is_maximal = np.zeros(len(doc_ids), dtype=bool)
    for depth in range(config.min_words, config.depth + 1):
        min_doc_ids = trees.over_nodes(depth, np.minimum, doc_ids)
        min_prev = trees.over_nodes(depth, np.minimum, prev_codes)
        is_left_diverse = (min_prev < 0) | (
            min_prev != trees.over_nodes(depth, np.maximum, prev_codes)
        )
        is_repeat = min_doc_ids < doc_ids
        n_words[is_repeat], first_ids[is_repeat] = depth, min_doc_ids[is_repeat]
        is_maximal[is_repeat] = is_left_diverse[is_repeat]

    # If the same word precedes all of a node's leaves, a repeat that starts earlier covers it.
    result = leaves.drop_columns("word_before")
    result = result.append_column("n_words", [n_words]).append_column(
        "first_doc_id", [first_ids]
    )
    return result.filter(is_maximal | (n_words == config.depth))


def _extract_suffixes(spans: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Return one row per suffix with its ``group``, ``path`` and preceding word.

    ``word_before`` is null if the previous suffix belongs to a split subtree. A single shard may
    underestimate the length of that suffix's repeat, so it is not guaranteed to cover this one.
    """
    position, group = col("place"), col("group")
    return (
        spans.withColumn("words", split("text", " "))
        .select("*", posexplode("groups").alias("place", "group"))
        .select(
            when(group < 0, -group - 1).otherwise(group).alias("group"),
            (group < 0).alias("is_in_piece"),
            *DOC_KEY,
            (col("start") + position).alias("start"),
            when(get("groups", position - 1) >= 0, get("words", position - 1)).alias(
                "word_before"
            ),
            concat_ws(" ", F.slice("words", position + 1, config.depth)).alias("path"),
        )
    )


def _find_earliest_leaves(spans: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Replicate each split subtree's earliest leaf (the first occurrence) to all of its shards."""
    sharded = _extract_suffixes(spans.where(array_min("groups") < 0), config).where(
        "is_in_piece"
    )
    return (
        sharded.groupBy(
            substring_index("path", " ", config.min_words).alias("prefix"), "group"
        )
        .agg(F.min(struct(*_LEAF_COLUMNS)).alias("leaf"))
        .withColumn("leaf", F.min("leaf").over(Window.partitionBy("prefix")))
        .select("group", "leaf.*")
    )


def _deduplicate_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split spans into originals to index and later duplicates, which are repeats but add no nodes."""
    hashed = spans.withColumn("digest", unhex(sha2("text", 256)))
    doc_id = col("doc_id")
    is_original = doc_id == col("first_doc_id")
    annotated = materialize_and_release(
        with_group_aggregates(
            hashed, ["digest"], doc_id, first_doc_id=(F.min, doc_id)
        ).select(
            *DOC_KEY,
            "start",
            size(split("text", " ")).alias("n_words"),
            "first_doc_id",
            when(is_original, col("text")).alias("text"),
        )
    )
    return annotated.where(is_original), annotated.where(~is_original).drop("text")


def find_maximal_repeats(texts: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    ``texts`` must include the document key. Each output row has that key, the repeat's ``start`` and
    ``n_words``, and a ``first_doc_id`` that contains it. Repeats longer than the tree depth may be
    returned as overlapping rows. Words are compared exactly, so hash collisions cannot cause false
    positives.
    """
    texts = texts.where(col("doc_id").isNotNull())
    n_bytes = coalesce(F.sum(octet_length("text")), lit(0)) + 1
    (corpus_bytes,) = texts.agg(n_bytes).first()
    spans, duplicates = _deduplicate_spans(
        find_shared_spans(texts, config.min_words, corpus_bytes)
    )

    suffix_count = coalesce(F.sum(col("n_words") - config.min_words + 1), lit(1))
    span_bytes, n_suffixes = spans.agg(n_bytes, suffix_count).first()
    n_groups = math.ceil(n_suffixes / config.max_suffixes)
    n_tasks = get_shuffle_partitions(texts)
    n_passes = math.ceil(span_bytes * config.depth / (_SHUFFLE_PER_PASS * corpus_bytes))
    n_passes = min(n_passes, math.ceil(n_groups / n_tasks))
    n_groups = max(n_groups, n_passes * n_tasks * GROUPS_PER_TASK)
    max_leaves = min(
        config.max_suffixes,
        max(n_suffixes // (n_passes * n_tasks), _SMALL_SUBTREE_SIZE),
    )
    grouped = materialize(
        with_suffix_groups(spans, config.min_words, n_suffixes, n_groups, max_leaves)
    )

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_repeats(group, config)

    earliest = materialize(_find_earliest_leaves(grouped, config))
    leaves = _extract_suffixes(grouped, config).select(earliest.columns).union(earliest)
    results = [duplicates]
    for pass_index in range(n_passes):
        groups = leaves.where(col("group") % n_passes == pass_index).groupBy("group")
        results.append(
            materialize_and_release(groups.applyInArrow(find_repeats, _REPEAT_SCHEMA))
        )
    return reduce(DataFrame.unionByName, results)
