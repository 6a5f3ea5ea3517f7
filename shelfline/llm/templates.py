"""Normalise texts into templates by replacing numbers, names and units with typed placeholders.

"Tom ran 5 km" and "Mary Ann ran twelve miles" both become ``<name> ran <number> <unit>``. Names are
detected by capitalisation, so each text also has a view without name placeholders, in which
duplicates that differ in case still match.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfline.llm.batches import to_list_array, is_run_start, record
from shelfline.llm.words import Words, hash_strings, window_hashes, window_starts

LITERAL, NUMBER, NAME, UNIT, PUNCTUATION = range(5)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of length, mass, volume, time, money and ratio. Names are pluralised; symbols are used as is.
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton milliliter liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro degree
""".split()
_UNIT_SYMBOLS = """
    mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min h hr hrs mph km/h
    usd eur gbp yen percent
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it let of on or so suppose that the then there these they this to was we
    what when where which while who why with you
""".split()

# Gendered pronouns vary with the name, so they are all normalised to one token.
_PRONOUNS = frozenset("he her hers herself him himself his she".split())

_WORD_KINDS = (
    dict.fromkeys(_SENTENCE_STARTERS, LITERAL)
    | dict.fromkeys(_NUMBER_WORDS, NUMBER)
    | dict.fromkeys(
        [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS], UNIT
    )
)
_WORD_CORE_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)


def read_word(word: str) -> tuple[int, str]:
    """Return a word's kind and its case-folded value, stripped of surrounding punctuation."""
    core = _WORD_CORE_PATTERN.search(unicodedata.normalize("NFKC", word))
    if core is None:
        return PUNCTUATION, ""
    value = core[0].casefold()
    if value in _PRONOUNS:
        return LITERAL, "they"
    if value in _WORD_KINDS:
        return _WORD_KINDS[value], value
    if value[0].isdigit():
        return NUMBER, value
    return (NAME if core[0][0].isupper() and not core[0].isupper() else LITERAL), value


def _build_template_views(
    texts: pa.Array,
) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Yield words, kinds and value hashes, first with names as literals, then as placeholders."""
    words = Words.split(texts, unicode_spaces=True)
    parsed = list(map(read_word, words.vocabulary.to_numpy(zero_copy_only=False)))
    kinds = np.array([kind for kind, _ in parsed], dtype=np.uint8)
    values = hash_strings([value for _, value in parsed])
    words = words.where(kinds[words.codes] != PUNCTUATION)
    yield words, np.where(kinds == NAME, LITERAL, kinds)[words.codes], values[
        words.codes
    ]
    is_name = kinds[words.codes] == NAME
    words = words.where(~is_name | is_run_start(is_name) | is_run_start(words.rows))
    yield words, kinds[words.codes], values[words.codes]


def extract_template_windows(
    texts: pa.Array,
    lengths: Iterable[int],
    predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield windows of the given lengths that satisfy ``predicate(hashes, length, template_sizes)``.

    Each record has the text's ``row``, the window's ``view``, ``start`` and ``length``, the full
    template's ``size``, the ``window`` hash, and the hashed placeholder values in ``slots``. Windows
    that are mostly placeholders would match almost anything, so their hashes include those values.
    """
    for view, (words, kinds, values) in enumerate(_build_template_views(texts)):
        is_slot = kinds != LITERAL
        symbols = np.where(is_slot, kinds, values)
        slot_offsets = np.concatenate([[0], np.cumsum(is_slot)])
        sizes = words.counts()
        positions = words.positions()
        for length in lengths:
            starts = window_starts(words.rows, length)
            n_slots = slot_offsets[starts + length] - slot_offsets[starts]
            hashes = window_hashes(symbols, length, view)[starts]
            is_mostly_slots = 2 * n_slots > length
            literal_values = values[
                starts[is_mostly_slots, None] + np.arange(length)
            ].ravel()
            hashes[is_mostly_slots] = window_hashes(literal_values, length, view)[
                ::length
            ]

            mask = predicate(hashes, length, sizes[words.rows[starts]])
            starts = starts[mask]
            indices = (starts[:, None] + np.arange(length)).ravel()
            yield record(
                row=words.rows[starts],
                view=np.full(len(starts), view),
                start=positions[starts],
                length=np.full(len(starts), length),
                size=sizes[words.rows[starts]],
                window=hashes[mask].view(np.int64),
                slots=to_list_array(
                    values[indices[is_slot[indices]]].view(np.int64), n_slots[mask]
                ),
            )
