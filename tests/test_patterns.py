"""User-supplied regex patterns match consistently regardless of input length."""

import pytest
from pyspark.sql.functions import col

from shelfline.functions.patterns import matches
from tests.builders import table


def evaluate_predicates(spark, texts: list, *predicates) -> list[tuple]:
    df = table(spark, "text string", [(text,) for text in texts])
    return list(zip(*df.select(*predicates).collect(), strict=True))


def test_repeated_group_avoids_catastrophic_backtracking_and_stack_overflow(spark):
    texts = [
        "a" * length + suffix for length in (400, 401, 100_000) for suffix in ("", "!")
    ]
    patterns = [r"^([a-z&&[^b]])+$", r"^([a-z]+ ?)+$", r"^(\p{L}| )+$"]
    results = evaluate_predicates(
        spark, texts, *(matches(col("text"), pattern) for pattern in patterns)
    )
    assert results == [(True, False) * 3] * len(patterns)


def test_matches_agrees_with_java_regex_engine(spark):
    texts = [None, "", "a", "ab", "b\n", "b\n\n", "b\r", "\x0b"]
    texts += ["é", "É🌿", "$", ")", "]", "7", "a-z"]
    atoms = [
        ".",
        "a|b",
        r"\s",
        r"\S",
        r"\w",
        r"[^\s]",
        r"\p{Alpha}",
        r"\p{Lu}",
        r"\u00e9",
        r"\$",
    ]
    atoms += [
        "[$)]",
        "[]a]",
        "[^]a]",
        "[a[0-9]]",
        "[a&&b]",
        r"[A-Za-z0-9_\- ]",
        r"\Q$\E",
        "[^a]",
    ]
    patterns = [f"^({atom})+$" for atom in atoms]
    results = evaluate_predicates(
        spark, texts, *(matches(col("text"), pattern) for pattern in patterns)
    )
    java_results = evaluate_predicates(
        spark, texts, *(col("text").rlike(f"(?d){p}") for p in patterns)
    )
    assert dict(zip(atoms, results, strict=True)) == dict(
        zip(atoms, java_results, strict=True)
    )


def test_rejects_repeated_group_with_backreference(spark):
    assert evaluate_predicates(
        spark, ["aa", "ab"], matches(col("text"), r"(a)\1[)+]?")
    ) == [(True, False)]
    with pytest.raises(ValueError, match="linear time"):
        matches(col("text"), r"(a)+\1")
