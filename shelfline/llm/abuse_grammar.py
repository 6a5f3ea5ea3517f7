"""A grammar for scoring abusive clauses, composed of five weighted transducers over word classes.

The insult and threat transducers can replace a word with an abuse marker. Negation and reported
speech downweight the markers in their scope. The target transducer accepts paths with exactly one
marker and weights them by whether a person is mentioned nearby. A clause's weight is the sum over
its paths, scaled so that an untargeted insult has weight 1.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import reduce

from shelfline.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """Word and punctuation classes, plus the two markers that the transducers emit."""

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    PERSON = 5
    NEGATOR = 6
    REPORT = 7
    PAUSE = 8
    STOP = 9
    INSULT_MARK = 10
    THREAT_MARK = 11


_MARKERS = (Symbol.INSULT_MARK, Symbol.THREAT_MARK)

# Scope length: the number of following words that a word of each class affects.
_INTENT_REACH = 3
_NEGATOR_REACH = 4
_PERSON_REACH = 4

_INTENSIFIER_WEIGHT = 1.5
_INTENDED, _UNINTENDED = 2.0, 0.25
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.1
_TARGETED_WEIGHT = 3.0
_UNTARGETED_WEIGHTS = {Symbol.INSULT_MARK: 1.0, Symbol.THREAT_MARK: 0.05}


def _remaining_scope(left: int, read: int, trigger: Symbol, scope_length: int) -> int:
    """Return the number of words remaining in ``trigger``'s scope. A pause ends every scope."""
    if read == trigger:
        return scope_length
    return 0 if read == Symbol.PAUSE else max(left - 1, 0)


def _insult_arcs(intensified: bool, read: int) -> Iterator[Arc]:
    """Mark an insult ("idiot"), with a higher weight after an intensifier ("utter idiot")."""
    yield read, 1.0, read == Symbol.INTENSIFIER
    if read == Symbol.INSULT:
        yield Symbol.INSULT_MARK, _INTENSIFIER_WEIGHT if intensified else 1.0, False


def _threat_arcs(left: int, read: int) -> Iterator[Arc]:
    """Mark a violent word, with a higher weight after a word of intent ("will hurt")."""
    next_state = _remaining_scope(left, read, Symbol.INTENT, _INTENT_REACH)
    yield read, 1.0, next_state
    if read == Symbol.VIOLENCE:
        yield Symbol.THREAT_MARK, _INTENDED if left else _UNINTENDED, next_state


def _negation_arcs(left: int, read: int) -> Iterator[Arc]:
    """Downweight markers in the scope of a negator ("not an idiot")."""
    weight = _NEGATION_WEIGHT if left and read in _MARKERS else 1.0
    yield read, weight, _remaining_scope(left, read, Symbol.NEGATOR, _NEGATOR_REACH)


def _reported_speech_arcs(reporting: bool, read: int) -> Iterator[Arc]:
    """Downweight markers between a reporting verb and the end of the clause."""
    weight = _REPORTED_SPEECH_WEIGHT if reporting and read in _MARKERS else 1.0
    yield read, weight, reporting or read == Symbol.REPORT


def _target_arcs(state: tuple[int | None, int], read: int) -> Iterator[Arc]:
    """Allow one marker per path and track whether a person is mentioned shortly before or after it.

    The state holds the marker, which becomes ``PERSON`` once targeted, and the remaining scope.
    """
    marker, left = state
    if read in _MARKERS:
        if marker is None:
            yield read, 1.0, (Symbol.PERSON, 0) if left else (read, _PERSON_REACH)
    elif marker is not None and read == Symbol.PERSON:
        yield read, 1.0, (Symbol.PERSON if left else marker, 0)
    else:
        yield read, 1.0, (
            marker,
            _remaining_scope(left, read, Symbol.PERSON, _PERSON_REACH),
        )


def _target_weight(state: tuple[int | None, int]) -> float:
    return (
        _TARGETED_WEIGHT
        if state[0] == Symbol.PERSON
        else _UNTARGETED_WEIGHTS.get(state[0], 0.0)
    )


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    n_symbols = len(Symbol)
    cascade = [
        Transducer.explore(False, n_symbols, _insult_arcs),
        Transducer.explore(0, n_symbols, _threat_arcs),
        Transducer.explore(0, n_symbols, _negation_arcs),
        Transducer.explore(False, n_symbols, _reported_speech_arcs),
        Transducer.explore((None, 0), n_symbols, _target_arcs, _target_weight),
    ]
    return reduce(Transducer.compose, cascade)
