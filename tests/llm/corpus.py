"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import table

_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "doc_id long, text string", list(rows))


def make_numbered_documents(spark, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_sorted_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names and those the operators use internally."""
    internal_cols = (
        "row text_hash found_id fingerprint root first copy start node _salt".split()
    )
    return df.withColumns(dict.fromkeys([*internal_cols, *names], lit("clutter")))


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: node for node in nodes}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
