"""Detect documents that contain benchmark items, even with different numbers, names or units."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    sequence,
    size,
    try_divide,
)

from shelfline.llm.batches import record, split_text_batches
from shelfline.llm.bloom import build_filter, might_contain
from shelfline.llm.documents import (
    DOC_KEY,
    join_doc_results,
    to_keyed_texts,
    unpack_doc_columns,
)
from shelfline.llm.templates import extract_template_windows
from shelfline.operators.hot_keys import LookupTable

_WINDOW_SCHEMA = """
    doc_id long, text_hash long, view long, start long, length long, size long, window long,
    slots array<long>
"""
_ITEM_COLUMNS = ("item_id", "item_hash", "view", "item_size")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Templates are compared in windows of ``window_words``. A shorter item forms a single window, and
    items under ``min_item_words`` are skipped as too generic. Aligned windows match if their slot
    consistency is at least ``min_consistency``. Together, the matches must cover at least
    ``min_words`` words or a ``min_coverage`` fraction of the item.
    """

    window_words: int = 8
    min_item_words: int = 5
    min_consistency: float = 0.75
    min_words: int = 13
    min_coverage: float = 0.8


def _extract_windows(
    texts: DataFrame, lengths: Sequence[int], predicate: Callable
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for windows in extract_template_windows(batch["text"], lengths, predicate):
                columns = dict(zip(windows.column_names, windows.columns, strict=True))
                row_idx = columns.pop("row")
                yield record(
                    **{name: batch[name].take(row_idx) for name in DOC_KEY}, **columns
                )

    return texts.mapInArrow(process_partition, _WINDOW_SCHEMA)


def _build_item_index(items: DataFrame, rule: ContaminationRule) -> LookupTable:
    def is_longest(hashes: np.ndarray, length: int, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes, rule.window_words) == length

    lengths = range(min(rule.min_item_words, rule.window_words), rule.window_words + 1)
    windows = _extract_windows(
        to_keyed_texts(items, "item_id", "text").distinct(), lengths, is_longest
    )
    renames = {name: f"item_{name}" for name in ("start", "size", "slots")}
    renames |= {"doc_id": "item_id", "text_hash": "item_hash"}
    return LookupTable.store(windows.withColumnsRenamed(renames), ["window"])


def _find_matching_windows(texts: DataFrame, index: LookupTable) -> DataFrame:
    """Pre-filter windows with a size-capped Bloom filter, then join to the index on their hash."""
    lengths = [
        length for (length,) in index.entries.select("length").distinct().collect()
    ]
    bloom_bc = texts.sparkSession.sparkContext.broadcast(
        build_filter(index.entries, "window")
    )

    def might_match(hashes: np.ndarray, length: int, sizes: np.ndarray) -> np.ndarray:
        return might_contain(bloom_bc.value, hashes)

    candidates = _extract_windows(texts, lengths, might_match).select(
        *DOC_KEY, "start", "window", "slots"
    )
    return index.attach_to(candidates)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _slot_consistency(pairs: Column) -> Column:
    """Score how consistently item slot values map to document slot values; 1 means one-to-one."""
    n_distinct = least(
        *(size(array_distinct(pairs[side])) for side in ("item_slots", "slots"))
    )
    return coalesce(try_divide(n_distinct, size(pairs)), lit(1.0))


def find_contamination(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each contaminated keyed text's item ids and maximum match size and coverage."""
    matches = _find_matching_windows(texts, _build_item_index(items, rule))
    positions = sequence("item_start", col("item_start") + col("length") - 1)
    alignments = matches.groupBy(
        *DOC_KEY, *_ITEM_COLUMNS, col("start") - col("item_start")
    ).agg(
        _collect_array_union(positions).alias("covered"),
        _collect_array_union(arrays_zip("item_slots", "slots")).alias("pairs"),
    )
    return (
        alignments.where(_slot_consistency(col("pairs")) >= rule.min_consistency)
        .groupBy(*DOC_KEY, *_ITEM_COLUMNS)
        .agg(size(_collect_array_union(col("covered"))).alias("n_words"))
        .withColumn("coverage", col("n_words") / col("item_size"))
        .where(
            (col("n_words") >= rule.min_words) | (col("coverage") >= rule.min_coverage)
        )
        .groupBy(*DOC_KEY)
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("n_words").alias("matched_words"),
            F.max("coverage").alias("coverage"),
        )
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``matched_words`` and ``coverage`` to every row.

    ``items`` must have ``item_id`` and ``text``. Full texts are searched, ignoring case, whitespace
    and punctuation around words. Output columns replace existing columns with the same names.

    Null and empty texts on either side never match. Rows with duplicate or null ids are evaluated
    independently by their text. Items with a null id can match but are omitted from ``item_ids``.
    Empty ``docs`` returns no rows, and empty ``items`` flags no documents.
    """
    matches = find_contamination(
        to_keyed_texts(docs, id_column, text_column), items, rule
    )
    return unpack_doc_columns(
        join_doc_results(docs, matches, "left", id_column, text_column),
        contaminated=col("item_ids").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        matched_words=coalesce("matched_words", lit(0)),
        coverage=coalesce("coverage", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving all columns unchanged."""
    matches = find_contamination(
        to_keyed_texts(docs, id_column, text_column), items, rule
    )
    return unpack_doc_columns(
        join_doc_results(docs, matches, "left_anti", id_column, text_column)
    )
