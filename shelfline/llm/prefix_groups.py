"""Partition suffixes by variable-length prefix into groups that fit in memory.

This follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very
Long Strings" (2011). A prefix with too many suffixes is extended until its subtree fits in
memory, and small subtrees are packed into groups, each built by a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.llm.batches import to_list_array, record, split_text_batches
from shelfline.llm.bloom import build_filter, might_contain
from shelfline.llm.words import Words, hash_strings, window_hashes, window_starts
from shelfline.scratch import materialize

_MAX_SUBTREE_SPLITS = 2**20


def _hash_prefixes(
    texts: pa.Array, min_words: int
) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """Return the words, suffix offsets, and prefix hashes for lengths 1, 2, 4 ... ``min_words``."""
    words = Words.split(texts)
    starts = window_starts(words.rows, min_words)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    lengths = [*(2**power for power in range((min_words - 1).bit_length())), min_words]
    return (
        words,
        starts,
        [window_hashes(word_hashes, length)[starts] for length in lengths],
    )


def _find_frequent_prefixes(
    spans: DataFrame, min_words: int, n_suffixes: int, limit: int
) -> DataFrame:
    """Return every ``prefix`` with more than ``limit`` suffixes, and none with under half that.

    Each batch emits only its locally frequent prefixes. Across all batches, a prefix is
    undercounted by at most half the limit.
    """

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, starts, hashes_by_length = _hash_prefixes(batch["text"], min_words)
            prefixes, counts = np.unique(
                np.concatenate(hashes_by_length), return_counts=True
            )
            is_frequent = counts > len(starts) / n_suffixes * limit / 2
            yield record(
                prefix=prefixes[is_frequent].view(np.int64), n=counts[is_frequent]
            )

    counts = spans.select("text").mapInArrow(count_frequent, "prefix long, n long")
    return (
        counts.groupBy("prefix").agg(F.sum("n").alias("n")).where(col("n") > limit / 2)
    )


def with_suffix_groups(
    spans: DataFrame, min_words: int, n_suffixes: int, n_groups: int, limit: int
) -> DataFrame:
    """Add ``groups``, the subtree group id of each suffix with at least ``min_words`` words.

    A suffix belongs to the subtree of its shortest prefix with at most ``limit`` suffixes. If even
    the ``min_words`` prefix is too frequent, the subtree is salted across groups, which is flagged
    by encoding group ``g`` as ``-g - 1``. Frequent prefixes are broadcast as a Bloom filter of
    bounded size, whose rare false positives only extend a prefix unnecessarily.
    """
    frequent = materialize(_find_frequent_prefixes(spans, min_words, n_suffixes, limit))
    bloom_filter = spans.sparkSession.sparkContext.broadcast(
        build_filter(frequent, "prefix")
    )

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, starts, hashes_by_length = _hash_prefixes(batch["text"], min_words)
            subtree_keys = np.empty(len(starts), np.uint64)
            unresolved = np.arange(len(starts))
            for prefixes in hashes_by_length:
                subtree_keys[unresolved] = prefixes[unresolved]
                unresolved = unresolved[
                    might_contain(bloom_filter.value, subtree_keys[unresolved])
                ]
            offsets = starts[unresolved]
            salts = (
                batch["text_hash"].to_numpy()[words.rows[offsets]] ^ offsets
            ) % _MAX_SUBTREE_SPLITS
            groups = (subtree_keys % n_groups).astype(np.int64)
            groups[unresolved] = -((groups[unresolved] + salts) % n_groups) - 1
            lengths = np.bincount(words.rows[starts], minlength=len(batch))
            yield batch.append_column("groups", to_list_array(groups, lengths))

    return spans.mapInArrow(
        assign_groups, f"{spans.schema.toDDL()}, groups array<long>"
    )
