"""Tests for clause-level toxicity scoring. All insults and threats are synthetic test data."""

import pytest

from shelfline.llm import jobs
from shelfline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from shelfline.llm.transducers import Transducer
from tests.builders import table, values
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)


def test_transducer_composition_chains_output_to_input():
    def maybe_flip(state, symbol):
        return [(symbol, 1.0, state), (1 - symbol, 0.5, state)]

    def parity(state, symbol):
        return [(symbol, 1.0, state ^ symbol)]

    flips = Transducer.explore(0, 2, maybe_flip)
    odd_parity = Transducer.explore(0, 2, parity, float)
    # Odd parity requires flipping either one of the three zeros or all three.
    assert flips.compose(odd_parity).weigh([0, 0, 0], [1, 1, 1]) == 3 * 0.5 + 0.5**3
    assert flips.compose(odd_parity).weigh([0], [0.2]) == 0.1


def test_abuse_weight_depends_on_clause_context(spark):
    weights = {
        "The weather is fine.": 0,
        "An idiot wrote this": 1,
        "You are an IDIOT!": 3,
        "You’re an utter idiot": 4.5,
        "Idiot that you are": 3,
        "You are not an idiot": 0.15,
        "The witness said: 'you idiot'": 0.3,
        "No, you idiot": 3,
        "So the witness said. You idiot": 3,
        "Thank you\nstupid printer": 1,
        "You stupid clown": 6,
        "I will hurt you": 6,
        "I will never hurt you": 0.3,
        "We will kill the process": 0.1,
    }
    scored = collect_sorted_by_doc_id(
        score_toxicity(make_numbered_documents(spark, weights), ToxicityModel())
    )
    assert [row.abuse_weight for row in scored] == pytest.approx(list(weights.values()))
    assert [row.score >= 0.3 for row in scored] == [
        weight > 1 for weight in weights.values()
    ]
    assert [tuple(clause) for clause in scored[8].clauses] == [("you idiot", 3.0)]


def test_edge_case_rows_are_each_scored_on_full_text(spark):
    long_text = generate_text(1, 400_000) + ". I will hurt you, you utter idiot"
    rows = [
        (1, None),
        (2, ""),
        (2, " ?! "),
        (3, "you idiot"),
        (3, "you idiot"),
        (None, long_text),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "score", "clauses")
    scored_df = score_toxicity(docs_df, ToxicityModel())
    assert values(scored_df, "doc_id", "abuse_weight") == [
        (None, 10.5),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 3),
        (3, 3),
    ]
    assert all(0 < score < 1 for score in values(scored_df, "score"))


def test_fit_learns_insults_without_overfitting_to_duplicate_documents(spark):
    clean = [generate_text(n, 60) for n in range(200)]
    toxic = [
        f"{generate_text(n, 20)} grumph {generate_text(n + 1, 20)} snorkel{n}"
        for n in range(200, 230)
    ]
    texts = [*clean, *toxic, *["one harmless teapot is grumph"] * 50]
    label_rows = [(n, int(n >= len(clean))) for n in range(len(texts))]
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [*label_rows, *label_rows[:9], (None, 1), (3, None)],
    )
    model = fit_toxicity_model(make_numbered_documents(spark, texts), labels_df)
    assert model.insults["grumph"] == model.insults["snorkel*"] == 1
    assert "teapot" not in model.insults

    unseen_df = make_numbered_documents(
        spark, ["a grumph and a snorkeller", "one harmless teapot", "not grumph"]
    )
    assert [
        row.score >= 0.3
        for row in collect_sorted_by_doc_id(score_toxicity(unseen_df, model))
    ] == [1, 0, 0]


def test_fit_returns_default_model_for_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, table(spark, "doc_id long, toxic int", [(1, 1)])
    )
    assert model == ToxicityModel()
    assert score_toxicity(empty_df, model).collect() == []


def test_held_out_recall_and_precision_meet_threshold(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores_df = jobs.toxicity_scores(spark, folder).where("held_out")
    labeled_rows = scores_df.join(
        jobs.read_corpus_table(spark, folder, "labels"), "doc_id"
    ).collect()
    n_true_positives = sum(row.predicted and row.toxic for row in labeled_rows)
    assert n_true_positives >= 0.85 * sum(row.toxic for row in labeled_rows) > 0
    assert n_true_positives >= 0.85 * sum(row.predicted for row in labeled_rows)
