"""A quality classifier: logistic regression on hashed word n-grams.

N-grams are built from lowercased words and from word shapes (``Aa,`` for ``Hello,``). Shapes let
the model detect all-caps text, symbol spam and repetition even in out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from shelfline.llm.batches import to_list_array, is_run_start, record, map_text_column
from shelfline.llm.documents import sample_labelled_docs
from shelfline.llm.logistic import Ftrl, fit_weights, sigmoid
from shelfline.llm.words import Words, hash_strings, window_hashes, window_starts
from shelfline.scratch import materialize

_BIAS_INDEX = 0
_REPEATED_WORD_SYMBOL = 1

# Maps a run of each character class to its placeholder in the word shape.
_WORD_SHAPES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}


def _encode_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape to a symbol. A repeat of the previous word gets a reserved symbol."""
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    symbols = hash_strings(shapes)[words.codes]
    symbols[~(is_run_start(words.codes) | is_run_start(words.rows))] = (
        _REPEATED_WORD_SYMBOL
    )
    return symbols


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer: maps n-grams of up to ``max_words`` to ``n_features`` sparse features."""

    n_features: int = 2**18
    max_words: int = 2

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format as (rows, features, values), ordered by row.

        Values are square roots of relative n-gram frequencies, which normalises for text length.
        """
        words = Words.split(texts)
        word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        flat_indices = [np.arange(len(texts)) * self.n_features + _BIAS_INDEX]
        for seed, symbols in enumerate([word_hashes, _encode_word_shapes(words)]):
            for length in range(1, self.max_words + 1):
                starts = window_starts(words.rows, length)
                buckets = window_hashes(symbols, length, seed)[starts] % (
                    self.n_features - 1
                )
                flat_indices.append(
                    words.rows[starts] * self.n_features + 1 + buckets.astype(np.int64)
                )
        nonzero_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, features = np.divmod(nonzero_indices, self.n_features)
        frequencies = counts / np.maximum(words.counts(), 1)[rows]
        return (
            rows,
            features,
            np.where(features == _BIAS_INDEX, 1.0, np.sqrt(frequencies)),
        )

    def sparse_rows(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's sparse feature vector as ``indices`` and ``values``."""
        rows, features, values = self.entries(texts)
        lengths = np.bincount(rows)
        return record(
            indices=to_list_array(features.astype(np.int32), lengths),
            values=to_list_array(values.astype(np.float32), lengths),
        )


@dataclass(frozen=True)
class QualityModel:
    """An n-gram vectorizer and one weight for each of its features."""

    ngrams: HashedNgrams
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = 10_000,
    ngrams: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on the full texts of at most ``max_examples`` documents labelled 1 (high quality) or 0.

    Null ids and labels are ignored, and duplicate ids count once. With no training examples, the
    model scores every text 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    examples = map_text_column(
        sample,
        "text",
        "indices array<int>, values array<float>",
        lambda: ngrams.sparse_rows,
    ).select("indices", "values", "label", xxhash64("doc_id").alias("order"))
    return QualityModel(
        ngrams, fit_weights(materialize(examples), ngrams.n_features, learner)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add or replace ``score_column`` with the probability that each text is high quality.

    Every row, including duplicates, is scored independently, without truncation or a shuffle. Null
    and empty texts are scored on the bias term alone. Empty input returns no rows.
    """
    ngrams = model.ngrams
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.RecordBatch:
        rows, features, values = ngrams.entries(texts)
        logits = np.bincount(rows, weights.value[features] * values)
        return record(**{score_column: sigmoid(logits)})

    return map_text_column(
        docs, text_column, f"`{score_column}` double", lambda: score_batch
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    packed = docs.select(col(text_column).alias("text"), struct("*").alias("row"))
    return score_quality(packed, model).where(col("score") >= min_score).select("row.*")
