"""Dictionary encoding and sliding-window hashing for the words in a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfline.llm.batches import lengths_to_offsets

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Distinct words are processed once, via ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    rows: np.ndarray  # index of the text that contains each word
    n_texts: int

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> Self:
        """Encode texts that are already split into words."""
        encoded = word_lists.flatten().dictionary_encode()
        rows = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, len(word_lists)
        )

    @classmethod
    def split(cls, texts: pa.Array, unicode_spaces: bool = False) -> Self:
        """Split texts into non-empty words on whitespace (ASCII only by default)."""
        split = (
            pc.utf8_split_whitespace if unicode_spaces else pc.ascii_split_whitespace
        )
        words = cls.of(split(texts))
        return words.where(
            pc.binary_length(words.vocabulary).to_numpy()[words.codes] > 0
        )

    def where(self, mask: np.ndarray) -> Self:
        """Return the words selected by ``mask``."""
        return replace(self, codes=self.codes[mask], rows=self.rows[mask])

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.rows)) - lengths_to_offsets(self.counts())[self.rows]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        totals = np.bincount(
            self.rows, vocab_values[self.codes], minlength=self.n_texts
        )
        return totals.astype(vocab_values.dtype)


def hash_strings(strings: pa.Array | Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    if isinstance(strings, pa.Array):
        strings = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def window_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` words that lies within one text."""
    last_rows = rows[length - 1 :]
    return np.flatnonzero(rows[: len(last_rows)] == last_rows)


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every complete sliding window of ``length`` symbols."""
    hashes = np.full(max(len(symbols) - length + 1, 0), seed, dtype=np.uint64)
    for offset in range(length):
        hashes ^= symbols[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
