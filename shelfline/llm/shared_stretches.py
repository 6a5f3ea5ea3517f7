"""Prefilter a corpus to the candidate spans that may contain a long duplicate substring.

Most suffixes in a corpus diverge from all others within a few words. They are filtered out using a
short fingerprint, so their text never has to be shuffled. The filter has false positives but no
false negatives: a span may contain no duplicate, but every duplicate lies within a span.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from shelfline.frames import get_shuffle_partitions
from shelfline.llm.batches import (
    GROUPS_PER_TASK,
    is_run_start,
    record,
    split_text_batches,
)
from shelfline.llm.words import Words, hash_strings, window_hashes, window_starts
from shelfline.scratch import materialize_and_release

_WINDOW_DTYPE = np.dtype([("fingerprint", "<u4"), ("start", "<i4"), ("doc_id", "<i8")])

# Sentinels: the fingerprint of a window already known to be shared, and its placeholder's start.
_KNOWN, _STAND_IN = 0, -1

# Bytes of text per bucket. This yields at most four million windows, and typically one million.
_BUCKET_BYTES = 8 * 2**20
_SIFT_BYTES = 32 * 2**20

_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "text": pa.string(),
    }
)


def _find_shared_windows(
    windows: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows shared across documents, and a mask of those to retain for later matching.

    The mask selects all unshared windows, plus one window per shared fingerprint, which is marked
    in place as a placeholder.
    """
    order = np.argsort(fingerprints)
    is_group_start = is_run_start(fingerprints[order])
    group_ids = np.cumsum(is_group_start)
    is_shared_group = np.zeros(len(windows) + 1, dtype=bool)
    is_shared_group[
        group_ids[is_run_start(windows["doc_id"][order]) & ~is_group_start]
    ] = True
    is_known_shared = (windows["start"] == _STAND_IN) | (
        windows["fingerprint"] == _KNOWN
    )
    is_shared_group[group_ids[is_known_shared[order]]] = True

    is_shared = np.empty_like(is_group_start)
    is_shared[order] = is_shared_group[group_ids]
    shared = windows.compress(is_shared & (windows["start"] != _STAND_IN))
    windows["start"][order[is_group_start & is_shared_group[group_ids]]] = _STAND_IN
    is_retained = ~is_shared
    is_retained[order[is_group_start]] = True
    return shared, is_retained


def _pack_windows(
    batch: pa.RecordBatch, min_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Serialize a batch's windows into one binary value per bucket.

    A window shared within the batch is sent to its hash bucket only once. Its occurrences are
    marked as known to be shared and partitioned by document id, so a passage that appears in every
    document does not create a hot bucket.
    """
    words = Words.split(batch["text"])
    starts = window_starts(words.rows, min_words)
    hashes = window_hashes(hash_strings(words.vocabulary)[words.codes], min_words)[
        starts
    ]
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["fingerprint"] = hashes.astype(np.uint32)
    windows["start"] = words.positions()[starts]
    windows["doc_id"] = batch["doc_id"].to_numpy()[words.rows[starts]]

    shared, is_retained = _find_shared_windows(windows, hashes)
    shared["fingerprint"] = _KNOWN
    bucket_keys = np.concatenate(
        [(hashes[is_retained] >> 32).astype(np.int64), shared["doc_id"]]
    )
    buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucketed = np.concatenate([windows.compress(is_retained), shared]).take(order)
    offsets = np.flatnonzero(is_run_start(buckets[order]))
    return record(
        bucket=buckets[order[offsets]].astype(np.int64),
        windows=pa.array(
            [chunk.tobytes() for chunk in np.split(bucketed, offsets)[1:]], pa.binary()
        ),
    )


def _unpack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for batch in batches:
        for payload in batch["windows"]:
            buffer += payload.as_py()
            if len(buffer) >= _SIFT_BYTES:
                yield np.frombuffer(buffer, _WINDOW_DTYPE)
                buffer = bytearray()
    yield np.frombuffer(buffer, _WINDOW_DTYPE)


def _find_shared_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a bucket's shared window offsets, retaining only one window per shared fingerprint."""
    seen = np.empty(0, _WINDOW_DTYPE)
    for chunk in _unpack_windows(batches):
        windows = np.concatenate([seen, chunk])
        shared, is_retained = _find_shared_windows(
            windows, windows["fingerprint"].copy()
        )
        seen = windows.compress(is_retained)
        yield record(doc_id=shared["doc_id"].copy(), start=shared["start"].copy())


def _extract_spans(batch: pa.RecordBatch, min_words: int) -> Iterator[dict]:
    """Yield the text span covered by each run of consecutive shared windows."""
    for doc, starts in zip(
        batch.drop_columns("starts").to_pylist(), batch["starts"], strict=True
    ):
        words = doc["text"].encode().split()
        starts = np.unique(starts.values.to_numpy())
        starts = starts[starts <= len(words) - min_words]
        run_offsets = np.flatnonzero(is_run_start(starts - np.arange(len(starts))))
        for run in np.split(starts, run_offsets)[1:]:
            yield doc | {
                "start": run[0],
                "text": b" ".join(words[run[0] : run[-1] + min_words]),
            }


def find_shared_spans(texts: DataFrame, min_words: int, corpus_bytes: int) -> DataFrame:
    """Return spans covering every sequence of ``min_words`` words that occurs under multiple ids.

    ``texts`` holds keyed documents with non-null ids. Each span has its document key, the offset of
    its first word as ``start``, and its words joined by single spaces as ``text``.
    """
    n_buckets = max(
        math.ceil(corpus_bytes / _BUCKET_BYTES),
        GROUPS_PER_TASK * get_shuffle_partitions(texts),
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_windows(batch, min_words, n_buckets)
            for batch in split_text_batches(batches)
        )

    def build_span_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(_extract_spans(batch, min_words)), _SPAN_SCHEMA
            )

    shared = materialize_and_release(
        texts.select("doc_id", "text")
        .mapInArrow(pack_batches, "bucket long, windows binary")
        .groupBy("bucket")
        .applyInArrow(_find_shared_starts, "doc_id long, start int")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
    )
    schema = "doc_id long, text_hash long, start int, text string"
    return materialize_and_release(
        texts.join(shared, "doc_id").mapInArrow(build_span_batches, schema)
    )
