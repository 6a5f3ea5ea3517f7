"""Lexicon for the abuse grammar: fixed word lists and insults learned from labeled examples."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, explode, left, lit, log, when

from shelfline.llm.abuse_grammar import Symbol
from shelfline.llm.batches import record, split_text_batches
from shelfline.llm.words import Words, hash_strings, window_hashes
from shelfline.scratch import materialize

# Common English insults that seed the lexicon before training.
SEED_INSULTS = """
    asshole bastard bitch clown coward cretin degenerate disgusting dumb dumbass fool freak idiot
    idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid
    trash vermin worthless
""".split()

# Fixed word lists for each class: English, then German, French and Spanish.
_CLASS_WORDS = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter maldito",
    Symbol.VIOLENCE: """
        beat burn choke destroy hang hurt kill murder punch rape shoot stab strangle torture
        töten umbringen frapper tuer golpear matar
    """,
    Symbol.INTENT: "going gonna i'll shall should wanna want we'll will werde vais voy",
    Symbol.PERSON: """
        he he's her him she she's them they they're you you're your yourself
        dich dir euch toi tu vous eres tú usted
    """,
    Symbol.NEGATOR: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein nicht niemals jamais pas nunca
    """,
    Symbol.REPORT: """
        alleged called claimed claims quoted replied reported said says shouted testified told wrote
        sagte schrieb dit écrit dijo escribió
    """,
    Symbol.PAUSE: ", but aber mais pero",
    Symbol.STOP: ".",
}
_CLASSES = {
    word: int(symbol)
    for symbol, words in _CLASS_WORDS.items()
    for word in words.split()
}

# Applied in order, these replacements leave only words, "." for clause ends and "," for pauses.
_NORMALISATIONS = {
    r"[^\pL\pM\pN' .!?;,:\n]+": " ",
    r"[.!?;\n]+": " . ",
    r"[,:]+": " , ",
}

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_ODDS_RATIO = 20.0


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and punctuation, adding a "." at both ends of each."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    for pattern, replacement in _NORMALISATIONS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    stop = pa.scalar(".", texts.type)
    space = pa.scalar(" ", texts.type)
    words = Words.split(pc.binary_join_element_wise(stop, texts, stop, space))
    return Words(
        pc.utf8_trim(words.vocabulary, "'"), words.codes, words.rows, words.n_texts
    )


def _lookup_terms(terms: pa.Array, lookup: Mapping[str, float]) -> np.ndarray:
    """Return each term's value in ``lookup``, defaulting to 0."""
    indices = pc.index_in(terms, pa.array(list(lookup), terms.type)).fill_null(
        len(lookup)
    )
    return np.array([*lookup.values(), 0])[indices.to_numpy()]


def classify_terms(
    terms: pa.Array, insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's symbol and weight. Insults ending in ``*`` are stems matched by prefix."""
    weights = _lookup_terms(terms, insults).astype(float)
    for length in reversed(_STEM_LENGTHS):
        stems = {
            term[:-1]: weight
            for term, weight in insults.items()
            if term[length:] == "*"
        }
        if stems:
            stem_weights = _lookup_terms(
                pc.utf8_slice_codeunits(terms, 0, length), stems
            )
            weights = np.where(weights > 0, weights, stem_weights)
    symbols = _lookup_terms(terms, _CLASSES)
    is_insult = (symbols == Symbol.OTHER) & (weights > 0)
    return np.where(is_insult, Symbol.INSULT, symbols), np.where(
        is_insult, weights, 1.0
    )


def _extract_term_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's distinct terms with a context hash of their first occurrence."""
    for batch in split_text_batches(batches):
        words = tokenize_clauses(batch["text"])
        _, first_idx = np.unique(
            words.rows * len(words.vocabulary) + words.codes, return_index=True
        )
        first_idx = first_idx[
            _lookup_terms(words.vocabulary, _CLASSES)[words.codes[first_idx]]
            == Symbol.OTHER
        ]
        context_hashes = window_hashes(hash_strings(words.vocabulary)[words.codes], 3)
        yield record(
            term=words.vocabulary.take(words.codes[first_idx]),
            context=context_hashes[first_idx - 1].astype(np.int32),
            toxic=batch["label"].to_numpy()[words.rows[first_idx]] >= 0.5,
        )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's toxicity rate against the overall base rate."""

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        ratio = count / (col("n_uses") * expected_rate)
        return when(count > 0, count * log(ratio)).otherwise(0.0)

    n_toxic = col("n_toxic")
    n_clean = col("n_uses") - col("n_toxic")
    meets_min_odds = n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * n_clean
    return when(
        meets_min_odds,
        weighted_log_ratio(n_toxic, base_rate)
        + weighted_log_ratio(n_clean, 1 - base_rate),
    ).otherwise(0)


def _count_stems(term_counts: DataFrame) -> DataFrame:
    return (
        term_counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .where(F.length("term") >= col("length"))
        .groupBy(concat(left("term", "length"), lit("*")).alias("term"))
        .agg(F.sum("n_uses").alias("n_uses"), F.sum("n_toxic").alias("n_toxic"))
    )


def fit_insult_lexicon(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the seed insults plus terms that predict toxic ``examples``, weighted by toxicity rate.

    Terms are counted once per distinct context, so duplicates of a toxic text do not inflate the
    scores of its harmless words. A term is selected if its log-likelihood ratio exceeds a threshold
    corrected for multiple comparisons. Terms that miss the threshold are aggregated by stem. The
    ``max_terms`` highest-scoring terms are kept.
    """
    term_counts = materialize(
        examples.mapInArrow(
            _extract_term_contexts, "term string, context int, toxic boolean"
        )
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("n_uses"), count_if("toxic").alias("n_toxic"))
    )
    n_terms, n_uses, n_toxic = term_counts.agg(
        F.count("*"), F.sum("n_uses"), F.sum("n_toxic")
    ).first()
    insults = dict.fromkeys(SEED_INSULTS, 1.0)
    if not n_toxic or n_toxic == n_uses:
        return insults
    score = _log_likelihood_ratio(n_toxic / n_uses)
    is_selected = (score > math.log(n_terms)) | col("term").isin(SEED_INSULTS)
    learned_terms = (
        term_counts.unionByName(_count_stems(term_counts.where(~is_selected)))
        .where(is_selected)
        .orderBy(score.desc(), "term")
        .limit(max_terms)
        .select("term", (col("n_toxic") + 1) / (col("n_uses") + 1))
    )
    return insults | dict(learned_terms.collect())
