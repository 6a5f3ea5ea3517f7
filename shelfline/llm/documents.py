"""Prepare documents for an operator and join its results back, preserving their other columns.

Documents are keyed by id and text hash. Rows with the same id but different text therefore get
separate results, and null ids do not cause partition skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from shelfline.scratch import materialize

DOC_KEY = ("doc_id", "text_hash")


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def _key(id_column: str, text_column: str) -> list[Column]:
    return [
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    ]


def to_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``. Ids must be integers."""
    return docs.select(
        *_key(id_column, text_column), sanitize_text(text_column).alias("text")
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join results on the document key, packing input columns into ``row`` to avoid collisions."""
    packed = docs.select(*_key(id_column, text_column), struct("*").alias("row"))
    renamed = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    same_id = col("doc_id").eqNullSafe(col("found_id"))
    same_text = col("text_hash") == col("found_hash")
    return packed.join(renamed, same_id & same_text, how).drop("found_id", "found_hash")


def unpack_doc_columns(joined: DataFrame, **results: Column) -> DataFrame:
    """Unpack ``row`` from :func:`join_doc_results` and add or replace columns from ``results``."""
    names = joined.schema["row"].dataType.names
    doc_columns = [
        results.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return joined.select(
        *doc_columns, *(column.alias(name) for name, column in results.items())
    )


def in_fold(n_folds: int, fold: int) -> Callable[[str], Column]:
    """Return a predicate for ids that hash to ``fold`` out of ``n_folds``. Null ids never match."""

    def predicate(id_column: str) -> Column:
        checksum = crc32(col(id_column).cast("string").cast("binary"))
        return (checksum % n_folds).eqNullSafe(fold)

    return predicate


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized DataFrame, in hash order of its unique key.

    Rows are pre-filtered within each partition, so only about twice that many reach the final task.
    """
    key_hash = xxhash64(key_column)
    candidates = df.where(pmod(key_hash, lit(max(df.count(), 1))) < 2 * max_rows + 64)
    return candidates.orderBy(key_hash, key_column).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``doc_id``, full ``text`` and ``label`` for up to ``max_examples`` labelled documents.

    Sampling uses a hash of the id, so it is independent of partitioning. Labels other than 0 and 1
    are ignored. Duplicate ids are aggregated to their mean label and their lexicographically
    greatest text.
    """
    texts = to_keyed_texts(docs, id_column, text_column)
    typed_labels = labels.select(
        col(id_column).cast("long").alias("doc_id"),
        col(label_column).cast("double").alias("label"),
    )
    doc_labels = materialize(
        typed_labels.where(col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    examples = texts.join(
        broadcast(bounded_sample(doc_labels, "doc_id", max_examples)), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
