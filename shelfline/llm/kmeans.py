"""Spherical k-means: cluster vectors by cosine similarity."""

import numpy as np
import pyarrow as pa

from shelfline.llm.batches import lengths_to_offsets

_DOT_PRODUCTS_PER_BATCH = 2**22


def to_unit_vectors(vectors: pa.ListArray, dimensions: int | None = None) -> np.ndarray:
    """Convert finite vectors to L2-normalised rows, zero-padded or truncated to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    dimensions = dimensions or lengths.max(initial=1)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]
    in_bounds = columns < dimensions
    matrix = np.zeros((len(vectors), dimensions))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return _normalise_rows(np.ldexp(matrix, -exponents), matrix)


def _normalise_rows(matrix: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=fallback.copy(), where=norms > 0)


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` centroids by cosine similarity, unordered."""
    k = min(k, len(centroids))
    nearest = np.empty((len(unit_vectors), k), dtype=np.int32)
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(unit_vectors), batch_size):
        cosines = unit_vectors[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = np.argpartition(cosines, -k, axis=1)[
            :, -k:
        ]
    return nearest


def fit_centroids(
    sample: np.ndarray, n_clusters: int, n_iterations: int = 10
) -> np.ndarray:
    """Fit up to ``n_clusters`` unit centroids, seeded by a shuffled ``sample``'s first rows."""
    centroids = sample[:n_clusters]
    for _ in range(n_iterations if len(sample) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = _normalise_rows(sums, centroids)
    return centroids
