"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import numpy as np
import pytest

from shelfline.llm import bloom, jobs
from shelfline.llm.decontamination import drop_contaminated, flag_contaminated
from tests.builders import table, values
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)

QUESTION_TEMPLATE = (
    "{} runs {} {} every morning, and {} runs {} {} more than that. "
    "How far do {} and {} run together in {} days?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", 5, "km", "Ann", 2, "km", "Tom", "Ann", 7)
SHORT_QUESTION = "Which river flows through old Vienna?"
ARITHMETIC_QUESTION = "Compute 3 + 14 + 15 + 92 + 65 + 35 + 89 + 79"


def benchmark(spark, *rows):
    return table(spark, "item_id long, text string", list(rows))


def test_detects_items_with_consistently_substituted_parameters(spark, join_strategy):
    expected = {
        QUESTION: [1],
        QUESTION.upper().replace(" ", "!!\n"): [1],
        QUESTION_TEMPLATE.format(
            "Mary Lou", "twelve", "miles", "Raj", 3.5, "miles", "Mary", "Raj", 30
        ): [1],
        QUESTION_TEMPLATE.format("Eve", 5, "km", "Bo", 2, "hours", "Max", "Kim", 7): [],
        " ".join(QUESTION.split()[4:17]): [1],
        " ".join(QUESTION.split()[4:16]): [],
        QUESTION.replace("that.", "that, as you know."): [1],
        f"{QUESTION} {QUESTION_TEMPLATE.format('Al', 1, 'm', 'Jo', 9, 'm', 'Al', 'Jo', 4)}": [
            1
        ],
        f"Which river flows through old Prague? {ARITHMETIC_QUESTION}": [2, 3],
        "Which river flows through the woods?": [],
        "Compute 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8": [],
        "True or false?": [],
    }
    items = benchmark(
        spark,
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, ARITHMETIC_QUESTION),
        (4, "True or false?"),
    )
    docs = make_numbered_documents(
        spark,
        [f"{generate_text(1, 30)} {text} {generate_text(2, 30)}" for text in expected],
    )
    flagged = collect_sorted_by_doc_id(flag_contaminated(docs, items))
    assert [row.item_ids for row in flagged] == list(expected.values())
    assert [row.contaminated for row in flagged] == list(map(bool, expected.values()))
    assert (flagged[0].matched_words, flagged[0].coverage) == (
        len(QUESTION.split()),
        1.0,
    )


def test_each_edge_case_row_is_checked_on_its_full_text(spark):
    rows = [(1, None), (2, ""), (2, QUESTION), (3, "?!"), (3, "?!"), (None, "clean")]
    rows += [(None, SHORT_QUESTION), (4, f"{generate_text(3, 400_000)} {QUESTION}")]
    docs = with_extra_columns(documents(spark, rows), "coverage", "item_ids")
    items = benchmark(
        spark, *[(1, QUESTION)] * 2, (None, SHORT_QUESTION), (2, None), (3, "")
    )

    flagged = flag_contaminated(docs, items)
    assert flagged.count() == len(rows)
    contaminated = values(flagged.where("contaminated"), "doc_id", "item_ids")
    assert contaminated == [(None, []), (2, [1]), (4, [1])]
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert values(clean, "doc_id") == [None, 1, 2, 3, 3]


def test_handles_empty_documents_or_benchmark(spark):
    assert values(
        drop_contaminated(make_numbered_documents(spark, [QUESTION]), benchmark(spark)),
        "doc_id",
    ) == [0]
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, (1, QUESTION))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_strangers"), [(bloom.MAX_BLOCKS, 5), (4, 5000)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_blocks, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    inserted, absent = np.random.default_rng(3).integers(
        2**64, size=(2, 5000), dtype=np.uint64
    )
    df = table(
        spark, "hash long", [(value,) for value in inserted.view(np.int64).tolist()]
    )
    blocks = bloom.build_filter(df, "hash")
    assert len(blocks) <= max_blocks and bloom.might_contain(blocks, inserted).all()
    assert bloom.might_contain(blocks, absent).sum() <= most_strangers


def test_corpus_flags_match_substring_search(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    docs, items = (
        jobs.read_corpus_table(spark, corpus_dir, t) for t in ("documents", "benchmark")
    )
    items = values(items, "item_id", "text")
    expected = {
        doc_id: [
            item_id for item_id, item in items if item.casefold() in text.casefold()
        ]
        for doc_id, text in values(docs, "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(values(jobs.benchmark_leaks(spark, corpus_dir), "doc_id", "item_ids"))
        == expected
    )
