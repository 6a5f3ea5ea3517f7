"""Tests for embedding clustering, checked against a brute-force reference."""

from math import inf, nan

import duckdb
import numpy as np

from shelfline.llm import jobs
from shelfline.llm.embedding_dedup import CellIndexConfig, cluster_embeddings
from shelfline.llm.kmeans import fit_centroids
from shelfline.sql_specs import load_sql
from tests.builders import table, values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import brute_force_components, with_extra_columns


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<double>, label int", list(rows))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(
    spark, vectors: np.ndarray, index_config: CellIndexConfig
) -> list:
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    return values(
        cluster_embeddings(df, 0.93, index_config), "vec_id", "n_links", "component_id"
    )


def test_centroids_converge_to_cluster_centres():
    rng = np.random.default_rng(1)
    sample = rotate_to_cosine(np.tile(np.eye(8)[:3], (200, 1)), 0.9, rng)
    assert (np.diag(fit_centroids(sample, 3)) > 0.99).all()


def test_links_are_counted_once_when_dense_cluster_is_tiled(spark):
    rng = np.random.default_rng(2)
    centres = normalise_vectors(rng.normal(size=(30, 16)))
    cluster = rotate_to_cosine(np.repeat(centres[:1], 150, axis=0), 0.97, rng)
    vectors = np.vstack(
        [
            centres,
            rotate_to_cosine(centres, 0.99, rng),
            cluster,
            cluster[:20],
            cluster[:5],
        ]
    )
    is_close = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(is_close).tolist()
    )

    actual = collect_embedding_groups(
        spark, vectors, CellIndexConfig(n_probes=3, max_cells=5, block_rows=40)
    )
    assert actual == [
        (n, is_close[n].sum(), components[n]) for n in range(len(vectors))
    ]


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(3)
    originals = normalise_vectors(rng.normal(size=(10_000, 64)))
    above_threshold = rotate_to_cosine(originals[:9000], 0.9301, rng)
    below_threshold = rotate_to_cosine(originals[9000:], 0.9299, rng)
    actual = collect_embedding_groups(
        spark,
        np.vstack([originals, above_threshold, below_threshold]),
        CellIndexConfig(),
    )
    n_links = np.array([links for _, links, _ in actual])
    assert n_links[:9000].mean() >= 0.97
    assert n_links.max() == 1 and not n_links[9000:10_000].any()


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    pair = np.array([[1.0, 0.1], [0.9, 0.45]], dtype=np.float32).astype(float)
    df = table(
        spark, "vec_id long, embedding array<float>", list(enumerate(pair.tolist()))
    )
    cosine = float(normalise_vectors(pair).prod(axis=0).sum())
    assert values(cluster_embeddings(df, cosine - 1e-12), "n_links") == [1, 1]
    assert values(cluster_embeddings(df, cosine + 1e-12), "n_links") == [0, 0]


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(singletons)]
    rows += [(20, [0.0, 0.0], 1), (21, [1.0, 0.0], None), (22, [1.0, 0.0], None)]
    rows += [(23, [1.0, 0.0], 2), (None, [2.0, 0.1], 1)]
    rows += [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 1), (2, [1e-300, 0.0], 1)]
    df = with_extra_columns(embeddings(spark, rows), "kept", "cell", "scope", "vector")
    actual = cluster_embeddings(df, scope_column="label")
    assert values(actual, *actual.columns) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        *((n, 0, n, True) for n in [*range(10, 17), *range(20, 24)]),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_transitive_clusters_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(4)
    steps = [normalise_vectors(rng.normal(size=(40, 32)))]
    for cosine in (0.95, 0.95, 0.9, 0.99):
        steps.append(rotate_to_cosine(steps[-1], cosine, rng))
    rows = [
        (n, vector, n % 2 + (n == 45))
        for n, vector in enumerate(np.vstack(steps).tolist())
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/*/*.parquet").create_view("embeddings")
        clusters = jobs.near_parallel_embeddings(spark, str(tmp_path))
        assert_matches_sql(clusters, connection, load_sql("near_parallel_embeddings"))
