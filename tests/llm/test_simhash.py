"""Tests for SimHash clustering, checked against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from shelfline.llm import golay, jobs
from shelfline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_links,
    cluster_by_simhash,
)
from shelfline.llm.tiles import UnionFind
from tests.builders import table, values
from tests.llm.corpus import (
    documents,
    brute_force_components,
    generate_text,
    with_extra_columns,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_golay_code_is_perfect():
    cell_sizes = np.bincount(golay.decode(np.arange(2**23)))
    assert len(cell_sizes) == 2**12 and set(cell_sizes) == {2**11}


@pytest.mark.parametrize("max_distance", range(golay.MAX_DISTANCE + 1))
def test_close_fingerprints_share_key_for_any_bit_error_distribution(max_distance):
    rng = random.Random(max_distance)
    segments = [range(22), range(22, 43), range(43, 64)]
    for error_counts in product(range(max_distance + 1), repeat=3):
        for _ in range(12 * (sum(error_counts) == max_distance)):
            flipped = [
                bit for bits in map(rng.sample, segments, error_counts) for bit in bits
            ]
            base = rng.getrandbits(64)
            pair = [
                to_signed_int64(base),
                to_signed_int64(base ^ sum(1 << bit for bit in flipped)),
            ]
            left, right = (
                golay.generate_fuzzy_keys(np.array([bits]), max_distance)[1]
                for bits in pair
            )
            assert set(left) & set(right)
            assert len(set(left)) == len(left) <= golay.max_keys(max_distance)


def test_distance_above_supported_maximum_raises():
    with pytest.raises(ValueError, match="bit distance"):
        golay.key_layouts(golay.MAX_DISTANCE + 1)


def test_union_find_root_is_smallest_node_in_component():
    edges = np.random.default_rng(4).integers(300, size=(220, 2))
    union_find = UnionFind(300)
    for batch in np.array_split(edges, 3):
        union_find.link(*batch.T)
    assert dict(enumerate(union_find.roots)) == brute_force_components(
        range(300), edges.tolist()
    )


def test_fingerprint_is_strict_bitwise_majority_of_spark_xxhash64(spark):
    shingles = ["a b É a\xa0b", "b É a\xa0b c", "É a\xa0b c d"]
    first, second, third = (
        spark.range(1).select(*(xxhash64(lit(s)) for s in shingles)).first()
    )
    assert (
        fingerprint(" A\tb\x0bÉ a\xa0B\n", 4) == fingerprint("a b É a\xa0b", 9) == first
    )
    assert fingerprint("a b É a\xa0b c", 4) == first & second
    assert (
        fingerprint("a b É a\xa0b c d", 4)
        == first & second | second & third | first & third
    )
    assert fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("block_rows", [40, 32_768])
def test_connected_components_match_brute_force(spark, block_rows):
    rng = random.Random(6)

    def flip_bits(bits: int, n_flips: int) -> int:
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        )

    chain = [0]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([3, 4, 4, 5])))
    fingerprints = {*chain, *(flip_bits(-1, rng.randrange(4)) for _ in range(150))}
    df = table(spark, "fingerprint long", [(bits,) for bits in [*fingerprints, *chain]])
    edges = find_fingerprint_links(df, 4, block_rows).distinct().collect()
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4
    ]
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, close_pairs
    )


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (9, long_text),
        (4, f"{long_text.upper()} more"),
        (5, None),
        (6, ""),
        (None, " "),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (7, "another text"),
        (None, "no id"),
        (None, "no id"),
    ]
    return with_extra_columns(documents(spark, rows), "component_id")


def test_assigns_edge_case_rows_to_clusters(odd_docs):
    assert values(cluster_by_simhash(odd_docs), "doc_id", "component_id") == [
        *[(None, None)] * 2,
        (None, 5),
        (4, 4),
        (5, 5),
        (6, 5),
        *[(7, 7)] * 3,
        (9, 4),
    ]


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert values(
        deduplicated.withColumn("end", F.right("text", lit(4))), "doc_id", "end"
    ) == [(None, "o id"), (4, "more"), (5, None), (7, "text"), (7, "wice")]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, data_dir):
    actual = jobs.near_copy_groups(spark, f"{data_dir}/sf0.01").collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in actual)
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in actual}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert close_pairs
    assert {row.doc_id: row.component_id for row in actual} == brute_force_components(
        fingerprints, close_pairs
    )
