"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jobs
from shelfline.llm.documents import sample_labelled_docs
from shelfline.llm.logistic import Ftrl
from shelfline.llm.quality import (
    HashedNgrams,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.builders import table, values
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][seed % 3]


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", list(rows))


@pytest.fixture(scope="module")
def model(spark):
    docs = make_numbered_documents(
        spark,
        [
            generate_text(n, 60) if n % 2 else generate_low_quality_text(n)
            for n in range(120)
        ],
    )
    labels = make_labels_df(
        spark, [*((n, n % 2) for n in range(120)), (None, 0), (1, None), (1, 1)]
    )
    return fit_quality_model(docs, labels, learner=Ftrl(shard_examples=40))


def test_ftrl_update_matches_published_algorithm():
    learner = Ftrl(alpha=0.3, beta=1.0, l1=0.2, l2=0.1)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= 0.2:
            return 0.0
        return -(z[i] - math.copysign(0.2, z[i])) / (
            (1.0 + math.sqrt(n[i])) / 0.3 + 0.1
        )

    for step in range(50):
        indices, x = rng.choice(5, 3, replace=False), rng.random(3)
        learner.learn(state, indices, x, step % 2)
        weights = [compute_weight(i) for i in indices]
        error = 1 / (1 + math.exp(-np.dot(weights, x))) - step % 2
        for i, w, g in zip(indices, weights, error * x, strict=True):
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.3 * w
            n[i] += g * g
    assert learner.weights(state) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["one two two", "two Three!", "", "  x  "]
    batched = HashedNgrams().sparse_rows(pa.array(texts)).to_pylist()
    assert batched == [
        HashedNgrams().sparse_rows(pa.array([t])).to_pylist()[0] for t in texts
    ]
    assert batched[2] == {"indices": [0], "values": [1.0]}


def test_rejects_low_quality_text_with_unseen_words(spark, model):
    texts = [
        generate_text(500, 80),
        generate_text(501, 5),
        "zebra " * 80,
        "WIN!! NOW!! " * 9,
        "a | b | c | d",
    ]
    scored = collect_sorted_by_doc_id(
        score_quality(make_numbered_documents(spark, texts), model)
    )
    assert [row.score >= 0.5 for row in scored] == [True, True, False, False, False]


def test_each_edge_case_row_is_scored_on_its_full_text(spark, model):
    good_text = generate_text(7, 300)
    bad_text = generate_text(8, 2000) + " zebra" * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, bad_text),
    ]
    docs = with_extra_columns(documents(spark, rows), "score")
    scores = dict(values(score_quality(docs, model), "doc_id", "score"))
    assert (
        scores[1] == scores[2] == pytest.approx(1 / (1 + math.exp(-model.weights[0])))
    )

    filtered = drop_low_quality(docs.where("text > ''"), model)
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id", "score") == [
        (None, "clutter"),
        (3, "clutter"),
        (3, "clutter"),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n % 40, generate_text(n, 3)) for n in range(80)])
    labels = make_labels_df(spark, [(n, 1) for n in range(400)])
    sample, repartitioned_sample = (
        values(
            sample_labelled_docs(df, labels, "quality", 10, "doc_id", "text"),
            "doc_id",
            "text",
        )
        for df in (docs, docs.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 10


def test_untrained_model_rejects_no_documents(spark):
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert values(
        score_quality(
            make_numbered_documents(spark, [generate_low_quality_text(1)]),
            untrained_model,
        ),
        "score",
    ) == [0.5]
    assert drop_low_quality(documents(spark, []), untrained_model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    scores = jobs.quality_scores(spark, corpus_dir).where("held_out")
    labelled = scores.join(
        jobs.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    assert (
        sum(row.predicted == row.quality for row in labelled)
        >= 0.97 * len(labelled)
        > 0
    )
