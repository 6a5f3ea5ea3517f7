"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram vector binds its letter vectors,
each rotated by its position. A text profile bundles (sums) its trigram vectors, and a language
prototype bundles the profiles of all its texts. See Joshi, Halseth and Kanerva, "Language Geometry
Using Random Indexing" (2016).
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.llm.batches import is_run_start, record, slice_by_size, map_text_column
from shelfline.llm.documents import sanitize_text
from shelfline.scratch import materialize

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_GRAMS_AT_ONCE = 1024
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 512, 2**20
_WORD_SEPARATOR = ord(" ")


def _normalise_code_point(code_point: int) -> int:
    """Lowercase letters and combining marks, and map anything else to the word separator."""
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


class Trigrams:
    """The distinct trigrams of each text in a small batch, weighted by log count."""

    def __init__(self, texts: pa.Array):
        padded = "".join(f" {text} " for text in texts.to_pylist())
        code_points = np.frombuffer(padded.encode("utf-32-le"), dtype="<i4")
        padded_lengths = pc.utf8_length(texts).to_numpy() + 2
        rows = np.repeat(np.arange(len(texts), dtype=np.int16), padded_lengths)
        present = np.flatnonzero(np.bincount(code_points))
        self.alphabet, inverse = np.unique(
            list(map(_normalise_code_point, present)), return_inverse=True
        )
        letter_index, is_letter = np.zeros((2, present[-1] + 1), dtype=np.int32)
        letter_index[present], is_letter[present] = inverse, [
            chr(p).isalpha() for p in present
        ]
        is_text_start = is_run_start(rows)
        self.has_letters = (
            np.maximum.reduceat(is_letter[code_points], np.flatnonzero(is_text_start))
            > 0
        )

        # Collapse consecutive word separators, which have alphabet index 0.
        letters = letter_index[code_points]
        keep = (letters > 0) | is_run_start(letters) | is_text_start
        letters, rows = letters[keep], rows[keep]
        end_rows = rows[_NGRAM_SIZE - 1 :]
        keys = np.zeros(len(end_rows), dtype=np.int64)
        for offset in range(_NGRAM_SIZE):
            keys *= len(self.alphabet)
            keys += letters[offset : offset + len(keys)]
        keys = (keys * len(texts) + end_rows)[rows[: len(keys)] == end_rows]
        keys, counts = np.unique(keys, return_counts=True)
        grams, self._rows = np.divmod(keys, len(texts))
        self._grams = grams[is_run_start(grams)]
        self._columns = np.cumsum(is_run_start(grams)) - 1
        self._weights = np.frexp(counts)[1]

    def _bind(self, grams: np.ndarray, letter_bits: np.ndarray) -> np.ndarray:
        """Compute the trigram vectors. XOR on packed sign bits is equivalent to multiplication."""
        letters = np.unravel_index(grams, [len(self.alphabet)] * _NGRAM_SIZE)
        rotated = [
            np.roll(letter_bits[idx], offset, axis=1)
            for offset, idx in enumerate(letters)
        ]
        signs = np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1).view(np.int8)
        return (1 - 2 * signs).astype(np.float32)

    def bundle(self, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum weighted trigram vectors into one profile per group, given each text's group id."""
        seeds = (hashlib.shake_128(chr(letter).encode()) for letter in self.alphabet)
        letter_bits = np.array(
            [np.frombuffer(s.digest(dimensions // 8), np.uint8) for s in seeds]
        )
        profiles = np.zeros((group_ids.max() + 1, dimensions))
        for start in range(0, len(self._grams), _GRAMS_AT_ONCE):
            vectors = self._bind(
                self._grams[start : start + _GRAMS_AT_ONCE], letter_bits
            )
            chunk = slice(
                *np.searchsorted(self._columns, [start, start + len(vectors)])
            )
            flat_indices = (
                group_ids[self._rows[chunk]] * len(vectors)
                + self._columns[chunk]
                - start
            )
            weights = np.bincount(
                flat_indices, self._weights[chunk], len(profiles) * len(vectors)
            )
            profiles += weights.reshape(len(profiles), -1).astype(np.float32) @ vectors
        return profiles


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts), _BYTES_AT_ONCE, _TEXTS_AT_ONCE)


def _normalise_profiles(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, each with a unit-length prototype vector."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    dimensions: int = 2048,
    max_languages: int = 8192,
) -> LanguageModel:
    """Fit one prototype per language from the full texts, ignoring rows with a null language.

    Each task emits one partial sum per language, so a dominant language does not become a hot key.
    The sums are integers and do not depend on partitioning. Because the model is broadcast,
    ``max_languages`` caps its size: more distinct languages raise ``ValueError``.
    """
    if dimensions % 8:
        raise ValueError("the number of dimensions must be a multiple of 8")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for chunk in _slice_texts(batch["text"]):
                labels = batch["language"][chunk].dictionary_encode()
                trigrams = Trigrams(batch["text"][chunk])
                profiles = trigrams.bundle(labels.indices.to_numpy(), dimensions)
                for language, profile in zip(
                    labels.dictionary.to_pylist(), profiles, strict=True
                ):
                    sums[language] += profile.astype(np.int64)
        for language, total in sums.items():
            yield record(
                language=[language] * dimensions,
                axis=np.arange(dimensions),
                total=total,
            )

    language = col(language_column).cast("string")
    sums = materialize(
        docs.where(language.isNotNull())
        .select(language.alias("language"), sanitize_text(text_column).alias("text"))
        .mapInArrow(compute_partial_sums, "language string, axis long, total long")
        .groupBy("language", "axis")
        .agg(F.sum("total").alias("total"))
    )
    if sums.count() > max_languages * dimensions:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    table = sums.toArrow().sort_by([("language", "ascending"), ("axis", "ascending")])
    prototypes = _normalise_profiles(
        table["total"].to_numpy().reshape(-1, dimensions).astype(float)
    )
    return LanguageModel(table["language"].unique().to_pylist(), prototypes)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's nearest language as ``lang_pred`` and its cosine similarity as ``score``.

    Ties go to the first language, and negative similarities are clipped to 0. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Existing
    columns with the same names are replaced. Every row, including duplicates, is scored
    independently, without truncation or a shuffle. Empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict_chunk(texts: pa.Array) -> pa.RecordBatch:
        trigrams = Trigrams(texts)
        profiles = trigrams.bundle(np.arange(len(texts)), prototypes.value.shape[1])
        cosines = _normalise_profiles(profiles) @ prototypes.value.T
        undetermined = np.where(trigrams.has_letters, -np.inf, np.inf)
        best = np.column_stack([cosines, undetermined]).argmax(axis=1)
        scores = (
            np.minimum(cosines.max(axis=1, initial=0.0), 1.0) * trigrams.has_letters
        )
        return record(lang_pred=labels[best], score=scores)

    def predict_batch(texts: pa.Array) -> pa.RecordBatch:
        return pa.concat_batches(
            [predict_chunk(texts[chunk]) for chunk in _slice_texts(texts)]
        )

    output_schema = "lang_pred string, score double"
    return map_text_column(docs, text_column, output_schema, lambda: predict_batch)
