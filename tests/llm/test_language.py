"""Tests for language identification, using naive reference vectors and held-out documents."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jobs
from shelfline.llm.language import Trigrams, fit_language_model, identify_language
from tests.builders import table, values
from tests.llm.corpus import documents, make_numbered_documents, with_extra_columns

SAMPLES = [
    (
        "en",
        "the weather is nice and they are walking through the town with their children",
    ),
    ("de", "das wetter ist schön und sie gehen mit ihren kindern durch die stadt"),
    ("ru", "погода хорошая и они гуляют по городу со своими детьми"),
    ("en", None),
    (None, "words of no known language"),
]


def make_samples_df(spark, rows):
    return table(spark, "lang string, text string", rows)


def compute_profile(normalised: str, dimensions: int) -> np.ndarray:
    def encode_char(char: str, position: int) -> np.ndarray:
        digest = hashlib.shake_128(char.encode()).digest(dimensions // 8)
        return np.roll(
            1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * position
        )

    total = np.zeros(dimensions)
    for trigram, count in Counter(
        normalised[n : n + 3] for n in range(len(normalised) - 2)
    ).items():
        total += count.bit_length() * np.prod(
            [encode_char(c, n) for n, c in enumerate(trigram)], axis=0
        )
    return total


def test_trigram_profiles_match_reference_implementation(monkeypatch):
    monkeypatch.setattr("shelfline.llm.language._GRAMS_AT_ONCE", 4)
    normalised = {
        "Banana, 12 BANANAS!": " banana bananas ",
        "": " ",
        "É𐐀": " é𐐨 ",
        "a": " a ",
    }
    actual = Trigrams(pa.array(list(normalised))).bundle(np.arange(4), 256)
    assert np.array_equal(
        actual, [compute_profile(text, 256) for text in normalised.values()]
    )


def test_each_edge_case_row_is_classified_on_its_full_text(spark):
    model = fit_language_model(
        with_extra_columns(make_samples_df(spark, SAMPLES * 2), "language")
    )
    rows = [(1, None), (2, ""), (3, "12 + \u03013!"), (4, "THE TOWN"), (4, "THE TOWN")]
    rows += [(None, "по городу"), (5, "0 " * 1_200_000 + "durch die Stadt")]
    predictions = identify_language(
        with_extra_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    assert values(predictions, "doc_id", "lang_pred") == [
        (None, "ru"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "en"),
        (4, "en"),
        (5, "de"),
    ]
    assert all(
        (0 < row.score <= 1) == (row.lang_pred != "und")
        for row in predictions.collect()
    )


def test_ties_break_alphabetically_regardless_of_partitioning(spark):
    df = make_samples_df(spark, [("b", "same words"), ("a", "same words")] * 5)
    model = fit_language_model(df)
    repartitioned_model = fit_language_model(df.repartition(3))
    assert np.array_equal(model.prototypes, repartitioned_model.prototypes)
    (prediction,) = identify_language(
        make_numbered_documents(spark, ["same words"]), model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(1))


def test_untrained_model_predicts_undetermined_language(spark):
    untrained_model = fit_language_model(make_samples_df(spark, []))
    predictions = identify_language(
        make_numbered_documents(spark, ["some words"]), untrained_model
    )
    assert values(predictions, "lang_pred", "score") == [("und", 0)]
    assert identify_language(documents(spark, []), untrained_model).collect() == []


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(make_samples_df(spark, SAMPLES), max_languages=2)


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    predictions = jobs.document_languages(spark, corpus_dir).where("held_out")
    labelled = predictions.join(
        jobs.read_corpus_table(spark, corpus_dir, "documents"), "doc_id"
    ).collect()
    assert (
        sum(row.lang_pred == row.lang for row in labelled) >= 0.98 * len(labelled) > 0
    )
