"""Generate fuzzy keys for 64-bit fingerprints using the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A segment is indexed under
the codewords (at most six) that it and its one-bit neighbours decode to. Two segments within
distance 2 share a neighbour, and therefore an index. See Berkovich and El-Qawasmeh, "Reversing
the Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

from itertools import combinations, permutations

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its dimensions.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_INDICES = 6

# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Segment match modes: raw bits (exact match), codeword index (up to two bit errors), or omitted.
_EXACT = "exact"
_FUZZY = "fuzzy"
_SKIPPED = "skipped"
_LAYOUT_BITS = 3

MAX_DISTANCE = 8


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(masks, weight)]
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def nearby_indices(segments: np.ndarray, width: int) -> np.ndarray:
    """Return each segment's distinct codeword indices as a row of six, padded with -1."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    indices = np.sort(decode(segments[:, None] ^ flip_masks), axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices, axis=1)[:, -_MAX_INDICES:]


def key_layouts(max_distance: int) -> list[tuple[str, ...]]:
    """Return key layouts such that at least one matches under any ``max_distance`` bit errors.

    If no segment has more than two errors, all three still share an index. Otherwise one has at
    least three, which bounds the errors in the others by the pigeonhole principle: with four
    errors, at most one remains. Keys span as many segments as this allows, because a single index
    would give only 4,096 buckets.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be from 0 to {MAX_DISTANCE}")
    if max_distance <= 2:
        base_layouts = [(_FUZZY, _FUZZY, _EXACT)]
    elif max_distance <= 4:
        base_layouts = [(_FUZZY, _FUZZY, _FUZZY), (_SKIPPED, _FUZZY, _EXACT)]
    elif max_distance == 5:
        base_layouts = [(_SKIPPED, _FUZZY, _FUZZY)]
    else:
        base_layouts = [(_SKIPPED, _SKIPPED, _FUZZY)]
    return sorted({layout for base in base_layouts for layout in permutations(base)})


def max_keys(max_distance: int) -> int:
    """Return the maximum number of keys per fingerprint."""
    return sum(
        _MAX_INDICES ** layout.count(_FUZZY) for layout in key_layouts(max_distance)
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints and their keys.

    Any two fingerprints within Hamming distance ``max_distance`` share at least one key.
    """
    segment_encodings = []
    for offset, width in _SEGMENTS:
        bits = fingerprints >> offset & (1 << width) - 1
        indices = nearby_indices(bits, width)
        segment_encodings.append(
            {_EXACT: (bits[:, None], width), _FUZZY: (indices, _INDEX_BITS)}
        )

    keys_by_layout = []
    for layout_id, layout in enumerate(key_layouts(max_distance)):
        keys = np.zeros((len(fingerprints), 1), dtype=np.int64)
        for mode, encodings in zip(layout, segment_encodings, strict=True):
            if mode != _SKIPPED:
                parts, width = encodings[mode]
                keys = (keys[:, :, None] << width | parts[:, None, :]).reshape(
                    len(keys), -1
                )
        keys_by_layout.append(keys << _LAYOUT_BITS | layout_id)
    keys = np.hstack(keys_by_layout)
    is_valid = keys >= 0  # A padding value of -1 makes the whole key negative
    return np.repeat(fingerprints, is_valid.sum(axis=1)), keys[is_valid]
