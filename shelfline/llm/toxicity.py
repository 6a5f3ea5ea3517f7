"""Score toxicity by matching clauses against a weighted finite-state grammar."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm.abuse_grammar import Symbol, build_abuse_grammar
from shelfline.llm.abuse_lexicon import (
    SEED_INSULTS,
    classify_terms,
    tokenize_clauses,
    fit_insult_lexicon,
)
from shelfline.llm.batches import to_list_array, record, map_text_column
from shelfline.llm.documents import sample_labelled_docs
from shelfline.llm.logistic import sigmoid
from shelfline.llm.transducers import Transducer
from shelfline.scratch import materialize

_RESULT_SCHEMA = """
    score double, abuse_weight double, n_words long,
    clauses array<struct<text:string,weight:double>>
"""

# Under the prior, an untargeted insult in a short text scores about 0.2, and a targeted one 0.8.
_PRIOR = (-4.0, 4.0, -0.5)
_PRIOR_PRECISION = 0.1
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon and logistic coefficients that map clause weights to a probability."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    coefficients: tuple[float, float, float] = _PRIOR


def _build_features(abuse_weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(abuse_weight), np.log1p(n_words / 100)]
    )


def _score_texts(
    texts: pa.Array, model: ToxicityModel, grammar: Transducer
) -> pa.RecordBatch:
    words = tokenize_clauses(texts)
    classes, term_weights = classify_terms(words.vocabulary, model.insults)
    symbols = classes[words.codes]

    # The grammar only accepts clauses that contain an insult or a violence term, so skip the rest.
    clause_ids = np.cumsum(symbols == Symbol.STOP)
    is_candidate = np.isin(
        clause_ids, clause_ids[np.isin(symbols, [Symbol.INSULT, Symbol.VIOLENCE])]
    )
    indices = np.flatnonzero(is_candidate & (symbols != Symbol.STOP))
    _, starts, lengths = np.unique(
        clause_ids[indices], return_index=True, return_counts=True
    )
    codes = words.codes[indices]
    inputs = classes[codes].tolist()
    factors = term_weights[codes].tolist()
    spans = map(slice, starts.tolist(), (starts + lengths).tolist())
    weights = np.array(
        [grammar.weigh(inputs[span], factors[span]) for span in spans], dtype=float
    )

    rows = words.rows[indices[starts]]
    tokens = words.vocabulary.take(codes)
    clause_texts = pc.binary_join(
        to_list_array(tokens, lengths), pa.scalar(" ", tokens.type)
    )
    clauses = record(text=clause_texts, weight=weights).to_struct_array()
    abuse_weight = np.bincount(rows, weights, minlength=len(texts)).astype(float)
    n_words = words.totals(
        np.isin(classes, [Symbol.PAUSE, Symbol.STOP], invert=True).astype(int)
    )
    return record(
        score=sigmoid(_build_features(abuse_weight, n_words) @ model.coefficients),
        abuse_weight=abuse_weight,
        n_words=n_words,
        clauses=to_list_array(clauses, np.bincount(rows, minlength=len(texts))),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1, along with the supporting evidence.

    ``clauses`` lists the matched clauses with their weights, ``abuse_weight`` is their sum, and
    ``n_words`` is the word count. Existing columns with the same names are overwritten.

    Rows are scored independently, without deduplication, truncation or a shuffle. Null and empty
    texts match nothing and get a low score. Empty input returns no rows.
    """
    grammar = build_abuse_grammar()

    def score_batch(texts: pa.Array) -> pa.RecordBatch:
        return _score_texts(texts, model, grammar)

    return map_text_column(docs, text_column, _RESULT_SCHEMA, lambda: score_batch)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit MAP logistic regression coefficients using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = _PRIOR_PRECISION / 2 * np.sum((coefficients - _PRIOR) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    estimate, improvement = np.array(_PRIOR), np.inf
    while improvement > _TOLERANCE:
        probabilities = sigmoid(features @ estimate)
        gradient = features.T @ (probabilities - labels) + _PRIOR_PRECISION * (
            estimate - _PRIOR
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(estimate)), gradient
        )
        while (improvement := loss(estimate) - loss(estimate - step)) < 0:
            step /= 2
        estimate -= step
    return tuple(estimate.tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn an insult lexicon in any language and calibrate scores on documents labelled 0 or 1.

    Trains on at most ``max_examples`` full texts and learns at most ``max_terms`` insults. Null ids
    and labels are ignored, and duplicate ids count once. With no examples, returns the default
    model, which covers common English insults.
    """
    examples = materialize(
        sample_labelled_docs(
            docs, labels, label_column, max_examples, id_column, text_column
        )
    )
    insults = fit_insult_lexicon(examples, max_terms)
    scored = score_toxicity(examples, ToxicityModel(insults))
    columns = scored.select("abuse_weight", "n_words", "label").toArrow().columns
    abuse_weight, n_words, targets = (column.to_numpy() for column in columns)
    return ToxicityModel(
        insults, _calibrate(_build_features(abuse_weight, n_words), targets)
    )
