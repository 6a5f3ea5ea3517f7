"""Tests for substring deduplication, checked against brute-force and SQL references."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jobs, shared_stretches
from shelfline.llm.documents import to_keyed_texts
from shelfline.llm.prefix_groups import with_suffix_groups
from shelfline.llm.substrings import remove_duplicate_substrings
from shelfline.llm.suffix_trees import Subtrees, SuffixTreeConfig, find_maximal_repeats
from shelfline.sql_specs import load_sql
from tests.builders import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)

SHAPES = [
    SuffixTreeConfig(5, 3),
    SuffixTreeConfig(5, 0, 8),
    SuffixTreeConfig(3, 2, 30),
    SuffixTreeConfig(3, 3, 6),
]


def expected_retained_words(texts: list[str], min_words: int) -> list[list[str]]:
    seen, retained = set(), []
    for words in map(str.split, texts):
        windows = [
            tuple(words[n : n + min_words]) for n in range(len(words) - min_words + 1)
        ]
        removed = {
            n + offset
            for n, w in enumerate(windows)
            if w in seen
            for offset in range(min_words)
        }
        retained.append([word for n, word in enumerate(words) if n not in removed])
        seen.update(windows)
    return retained


def test_leaves_are_grouped_by_common_prefix():
    paths = ["a b c", "x y", "a b d", "a b c", "a", "x y"]
    trees = Subtrees(pa.array(paths), depth=3)
    node_sizes = {1: [4, 2, 4, 4, 4, 2], 2: [3, 2, 3, 3, 1, 2], 3: [2, 1, 1, 2, 1, 1]}
    for depth, sizes in node_sizes.items():
        n_leaves = trees.over_nodes(depth, np.add, np.ones(len(paths)))
        assert n_leaves[np.argsort(trees.leaves)].tolist() == sizes


def test_repeat_is_reported_once_at_maximal_length(spark):
    docs = make_numbered_documents(
        spark, ["p a b c d e q", "r s a b c d e t", "u c d e v"]
    )
    repeats = find_maximal_repeats(
        to_keyed_texts(docs, "doc_id", "text"), SuffixTreeConfig(3, 5)
    )
    actual = values(repeats, "doc_id", "start", "n_words", "first_doc_id")
    assert actual == [(1, 2, 5, 0), (2, 1, 3, 0)]


@pytest.mark.parametrize("shape", SHAPES)
def test_deduplication_matches_brute_force_across_tree_configs(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(shared_stretches, "_SIFT_BYTES", 160)
    rng = random.Random(8)
    texts = [" ".join(rng.choices("aaabcdeF", k=rng.randrange(40))) for _ in range(50)]
    texts += [
        f"{generate_text(n, 4)} on every page of the site {generate_text(-n, 2)}"
        for n in range(1, 40)
    ]
    actual = collect_sorted_by_doc_id(
        remove_duplicate_substrings(
            make_numbered_documents(spark, texts).repartition(3), shape
        )
    )
    assert [row.text.split() for row in actual] == expected_retained_words(
        texts, shape.min_words
    )
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in actual)


def test_frequent_words_and_passages_do_not_skew_group_sizes(spark):
    texts = [f"the {generate_text(n, 3)} the same three words" for n in range(600)] + [
        "ha " * 900
    ]
    spans = to_keyed_texts(
        make_numbered_documents(spark, texts).repartition(3), "doc_id", "text"
    )
    grouped = with_suffix_groups(spans, 3, n_suffixes=4498, n_groups=100, limit=45)
    groups = [group for row in grouped.collect() for group in row.groups]
    assert len(groups) == 4498
    assert max(Counter(max(group, -group - 1) for group in groups).values()) < 3 * 45


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 13)
    unshared_text = generate_text(2, 20)
    long_text = generate_text(3, 150_000)
    rows = [
        (None, passage),
        (1, None),
        (2, " "),
        (3, f"{passage}\n{passage} "),
        (4, unshared_text),
        (4, unshared_text),
    ]
    rows += [
        (5, f"Before.\n\n{passage}\tafter\xa0it\nmore"),
        (5, f"{generate_text(1, 12)} other"),
    ]
    rows += [(6, long_text), (7, f"{long_text} end"), (8, passage.upper())]
    actual = remove_duplicate_substrings(
        with_extra_columns(documents(spark, rows), "n_words", "repeats")
    ).collect()

    changed = {
        (row.doc_id, row.text, tuple(*row.removed_spans))
        for row in actual
        if row.n_removed
    }
    assert changed == {
        (5, "Before.\n\nafter\xa0it\nmore", (1, 14)),
        (7, "end", (0, 150_000)),
    }
    assert len(actual) == len(rows) and {row.repeats for row in actual} == {"clutter"}
    assert all((row.doc_id, row.text) in rows for row in actual if not row.n_removed)
    assert {row.n_words for row in actual if row.doc_id in (1, 2)} == {0}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_downstream_filter_does_not_reevaluate_udf(spark, capsys):
    remove_duplicate_substrings(make_numbered_documents(spark, ["some words"])).where(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_corpus_deduplication_matches_reference_sql(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        actual = jobs.repeated_passage_cuts(spark, corpus_dir)
        assert_matches_sql(actual, connection, load_sql("repeated_passage_cuts"))
