"""Cluster near-duplicate embeddings by cosine similarity within spherical k-means cells.

Follows Abbas et al., "SemDeDup" (2023), except that each vector is assigned to several of its
nearest cells, so that pairs across a cell boundary are also found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from shelfline.llm.batches import to_list_array, slice_by_size
from shelfline.llm.documents import bounded_sample
from shelfline.llm.kmeans import fit_centroids, find_nearest_centroids, to_unit_vectors
from shelfline.llm.tiles import UnionFind, group_into_tiles
from shelfline.operators.components import connected_components
from shelfline.operators.hot_keys import salted_join, with_group_aggregates
from shelfline.scratch import materialize

_ROWS_PER_CHUNK = 256
_COMPONENTS_PER_BATCH = 2**20
_SAMPLES_PER_CELL = 64


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for assigning vectors to k-means cells.

    Each vector is assigned to its ``n_probes`` nearest cells. The cell count targets about
    ``cell_rows`` vectors per cell and scope, and is capped at ``max_cells`` to bound the centroid
    broadcast. Centroids are fitted on at most ``max_sample`` vectors. Cells larger than
    ``block_rows`` are split into tiles but still compared exhaustively.
    """

    n_probes: int = 5
    cell_rows: int = 512
    max_cells: int = 32_768
    max_sample: int = 131_072
    block_rows: int = 2048


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return vector.isNotNull() & is_finite & exists(vector, lambda x: x != 0)


def _preserve_precision(vectors: DataFrame, column: str) -> Column:
    """Keep float vectors in single precision for the shuffle; tasks upcast them losslessly."""
    ((_, dtype),) = vectors.select(column).dtypes
    return col(column).cast(dtype if dtype == "array<float>" else "array<double>")


def _fit_cell_centroids(points: DataFrame, config: CellIndexConfig) -> np.ndarray:
    (max_scope_size,) = points.groupBy("scope").count().agg(F.max("count")).first()
    n_cells = math.ceil((max_scope_size or 1) * config.n_probes / config.cell_rows)
    n_cells = min(n_cells, config.max_cells)
    sample = bounded_sample(
        points, "digest", min(n_cells * _SAMPLES_PER_CELL, config.max_sample)
    )
    vectors = sample.select("vector").toArrow()["vector"].combine_chunks()
    return fit_centroids(to_unit_vectors(vectors), n_cells)


def _assign_cells(points: DataFrame, config: CellIndexConfig) -> DataFrame:
    """Assign each point to its nearest ``cells`` and explode to one row per ``cell``."""
    centroids_bc = points.sparkSession.sparkContext.broadcast(
        _fit_cell_centroids(points, config)
    )

    @arrow_udf("array<int>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for row_slice in slice_by_size(
                vectors.value_lengths(), _COMPONENTS_PER_BATCH
            ):
                unit_vectors = to_unit_vectors(
                    vectors[row_slice], centroids_bc.value.shape[1]
                )
                cells = find_nearest_centroids(
                    unit_vectors, centroids_bc.value, config.n_probes
                )
                yield to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

    return points.withColumn("cells", assign_cells_udf("vector")).withColumn(
        "cell", explode("cells")
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point with its tile-local ``n_links`` and component root (``other``)."""
    unit_vectors = to_unit_vectors(tile["vector"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    row_idx, col_idx = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )

    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    col_vectors = unit_vectors[col_idx].T
    for start in range(0, len(row_idx), _ROWS_PER_CHUNK):
        chunk = row_idx[start : start + _ROWS_PER_CHUNK]
        is_match = unit_vectors[chunk] @ col_vectors >= min_cosine
        left, right = np.nonzero(
            is_match & (chunk[:, None] < col_idx) if low == high else is_match
        )
        left, right = chunk[left], col_idx[right]
        # Count a pair only in its lowest shared cell to avoid double counting.
        is_new = (lower_cells[left, :, None] != cells[right, None, :]).all(axis=(1, 2))
        left, right = left[is_new], right[is_new]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        union_find.link(left, right)
    links = pa.table(
        {"node": nodes, "other": nodes[union_find.roots], "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _cluster_points(
    points: DataFrame, min_cosine: float, config: CellIndexConfig
) -> DataFrame:
    """Return each point's ``digest``, ``n_links`` per copy, and connected component ``root``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_cosine)

    assignments = (
        _assign_cells(points, config).drop("digest").withColumn("width", size("vector"))
    )
    tiles = group_into_tiles(
        assignments, ["scope", "width", "cell"], "node", config.block_rows
    )
    links = materialize(
        tiles.applyInArrow(process_tile, "node long, other long, n_links long")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        points.join(link_counts, "node", "left")
        .join(connected_components(links, "node", "other"), "node", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("root"),
        )
    )


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    config: CellIndexConfig = CellIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scope_column: str | None = None,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they share a cell, scope and dimension, and their double-precision cosine
    similarity is at least ``min_cosine``. ``n_links`` counts a row's direct neighbours.
    ``component_id`` is the smallest id in its connected component, and rows with that id are
    marked ``kept``.

    A row has no links if its scope is null, or its vector is null, zero, or contains a null or
    non-finite value. Duplicate rows are linked to each other, and identical vectors are
    deduplicated before comparison. A null id is kept only if its component has no non-null id.
    Other columns are ignored, and empty input returns no rows.
    """
    df = vectors.select(
        col(id_column).alias("vec_id"),
        (col(scope_column) if scope_column else lit(0)).alias("scope"),
        _preserve_precision(vectors, vector_column).alias("vector"),
    )
    is_valid = col("scope").isNotNull() & _is_valid_vector(col("vector"))
    hashes = (
        xxhash64(lit(salt), "scope", "vector").alias(salt) for salt in ("high", "low")
    )
    valid_df = df.where(is_valid).withColumn("digest", struct(*hashes))
    points = materialize(
        valid_df.groupBy("digest", "scope")
        .agg(first("vector").alias("vector"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    clusters = _cluster_points(points, min_cosine, config)
    vec_id = col("vec_id")
    joined = salted_join(
        valid_df.select("vec_id", "digest"), clusters, ["digest"], spread_by=vec_id
    )
    clustered_df = with_group_aggregates(
        materialize(joined), ["root"], vec_id, component_id=(F.min, vec_id)
    )
    invalid_df = df.where(~is_valid).select("vec_id", lit(0).cast("long"), "vec_id")
    return (
        clustered_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", vec_id.eqNullSafe(col("component_id")))
    )
