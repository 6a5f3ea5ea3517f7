"""Exact substring deduplication: remove passages that already appear in an earlier document."""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfline.llm.batches import SLICE_BYTES, slice_by_size
from shelfline.llm.documents import (
    DOC_KEY,
    join_doc_results,
    to_keyed_texts,
    unpack_doc_columns,
    sanitize_text,
)
from shelfline.llm.suffix_trees import SuffixTreeConfig, find_maximal_repeats

_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def _remove_spans(text: bytes, repeats: pa.StructArray | None) -> tuple:
    """Remove the words covered by ``repeats``. Remaining words keep the whitespace after them."""
    if repeats is None:
        return text, len(text.split()), 0, []
    words = _WORD_AND_SPACE.findall(text)
    starts, lengths = (field.to_numpy() for field in repeats.flatten())
    start_counts = np.bincount(starts, minlength=len(words) + 1)
    stop_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    is_removed = np.cumsum(start_counts - stop_counts) > 0
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    retained_text = b"".join(compress(words, (~is_removed).tolist())).rstrip()
    return retained_text, len(words), int(is_removed.sum()), spans


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for chunk in slice_by_size(pc.binary_length(texts), SLICE_BYTES):
            docs = zip(texts[chunk].to_pylist(), repeats[chunk], strict=True)
            yield pa.array(
                [
                    _remove_spans(text.encode(), doc_repeats.values)
                    for text, doc_repeats in docs
                ],
                _REMOVAL_RESULT_TYPE,
            )


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove sequences of ``config.min_words`` or more words that also occur under a smaller id.

    Words are split on ASCII whitespace and matched exactly, always against the original input.
    Every row is returned with its deduplicated text, ``n_words`` before removal, ``n_removed``, and
    ``removed_spans`` as zero-based word offsets with an exclusive ``stop``. Existing columns with
    the same names are replaced.

    A text with nothing to remove is unchanged, even if null. Repeats within a document, or between
    rows with the same id, are kept. Rows with a null id are neither trimmed nor matched against.
    """
    repeats = (
        find_maximal_repeats(to_keyed_texts(docs, id_column, text_column), config)
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "n_words")).alias("repeats"))
    )
    original_text = f"row.`{text_column}`"
    removal_expr = arrow_udf(
        _remove_spans_in_batches, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )(sanitize_text(original_text), "repeats")
    joined = join_doc_results(docs, repeats, "left", id_column, text_column)
    result = col("cut")
    retained_text = when(result["n_removed"] > 0, result["text"]).otherwise(
        col(original_text)
    )
    # Exploding stops the optimizer from evaluating the UDF again for a filter on its results.
    return unpack_doc_columns(
        joined.withColumn("cut", explode(array(removal_expr))),
        **{text_column.lower(): retained_text},
        n_words=result["n_words"],
        n_removed=result["n_removed"],
        removed_spans=result["spans"],
    )
