"""Near-duplicate clustering using SimHash fingerprints joined on Golay-code keys."""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, struct, xxhash64

from shelfline.frames import get_shuffle_partitions
from shelfline.llm.batches import SLICE_ROWS, record, map_text_column
from shelfline.llm.documents import (
    DOC_KEY,
    join_doc_results,
    to_keyed_texts,
    unpack_doc_columns,
)
from shelfline.llm.golay import generate_fuzzy_keys, max_keys
from shelfline.llm.tiles import UnionFind, group_into_tiles
from shelfline.operators.components import connected_components
from shelfline.operators.hot_keys import salted_join, with_group_aggregates
from shelfline.scratch import materialize

_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the signed SimHash: the bitwise majority of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _find_verified_links(tile: pa.Table, max_distance: int) -> pa.Table:
    """Self-join a tile on the key and return a spanning forest of pairs within ``max_distance``."""
    order = np.argsort(tile["key"].to_numpy())
    keys = tile["key"].to_numpy()[order]
    fingerprints = tile["fingerprint"].to_numpy()[order]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    forest = UnionFind(len(distinct))
    bits = fingerprints.view(np.uint64)
    keys = np.append(keys, -1)
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[keys[left] == keys[left + offset]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        forest.link(nodes[matches], nodes[matches + offset])
        offset += 1
    roots = distinct[forest.roots]
    is_non_root = roots != distinct
    return pa.table({"fingerprint": distinct[is_non_root], "other": roots[is_non_root]})


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 32_768
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    Most keys belong to one fingerprint, so keys are hashed into bins of about half ``block_rows``.
    A bin that is oversized because of a hot key is split into tiles.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    n_bins = math.ceil(
        2 * max(distinct.count(), 1) * max_keys(max_distance) / block_rows
    )

    def generate_join_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), SLICE_ROWS):
                key_fingerprints, keys = generate_fuzzy_keys(
                    values[start : start + SLICE_ROWS], max_distance
                )
                yield record(fingerprint=key_fingerprints, key=keys)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_verified_links(tile, max_distance)

    # Keys far outnumber fingerprints, so the materialized table would have too few partitions.
    repartitioned = distinct.repartition(
        get_shuffle_partitions(distinct), "fingerprint"
    )
    keyed = repartitioned.mapInArrow(generate_join_keys, "fingerprint long, key long")
    binned = keyed.withColumn("bin", pmod(xxhash64("key"), lit(n_bins)))
    tiles = group_into_tiles(binned, ["bin"], "fingerprint", block_rows)
    return tiles.applyInArrow(find_tile_links, "fingerprint long, other long")


def _assign_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, ``fingerprint`` and connected component ``root``."""

    def fingerprint_batch(batch: pa.Array) -> pa.RecordBatch:
        values = [fingerprint(text, shingle_words) for text in batch.to_pylist()]
        return record(fingerprint=pa.array(values, pa.int64()))

    fingerprints = materialize(
        map_text_column(
            texts, "text", "fingerprint long", lambda: fingerprint_batch
        ).drop("text")
    )
    links = find_fingerprint_links(fingerprints, max_distance)
    components = connected_components(links, "fingerprint", "other").toDF(
        "fingerprint", "root"
    )
    clustered = salted_join(
        fingerprints, components, ["fingerprint"], "left", struct(*DOC_KEY)
    )
    return clustered.withColumn("root", coalesce("root", "fingerprint"))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false
    negatives. ``component_id`` is the smallest id in the connected component, or null if all its
    ids are null. Null and blank texts have fingerprint 0 and are clustered like any other. Long
    texts are not truncated. Duplicate rows are preserved, and empty input returns no rows.

    Fingerprints are deduplicated first, so exact duplicates add no comparison cost.
    """
    clustered = _assign_components(
        to_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    min_id = (F.min, col("doc_id"))
    labelled = with_group_aggregates(
        clustered, ["root"], struct(*DOC_KEY), component_id=min_id
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by row content.
    """
    clustered = _assign_components(
        to_keyed_texts(docs, id_column, text_column), shingle_words, max_distance
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOC_KEY)
    representatives = (
        clustered.groupBy("root").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    retained = join_doc_results(
        docs, representatives, "left_semi", id_column, text_column
    )
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return unpack_doc_columns(
        retained.withColumn("copy", row_number().over(dedup_window)).where(
            col("copy") == 1
        )
    )
