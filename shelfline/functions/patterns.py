"""Search full texts for user-supplied regular expressions in Java syntax.

Java's regex engine recurses once per repetition of a group and can backtrack catastrophically.
Patterns with a repeated group therefore use Arrow's RE2, which runs in linear time. The choice of
engine depends only on the pattern, so its semantics do not vary with text length.
"""

import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_TOKEN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\[pPx]\{.*?\}|\\[pPc].|\\u.{4}|\\.|\[\^?\]?|.", re.DOTALL
)

# Character classes, and the subset that Java and RE2 interpret identically.
_CHARACTER_SET = re.compile(r"\[|\\[pPsShHvVuce]")
_PLAIN_SET = re.compile(r"\[(?:[^\[\]\\&]|\\[dwnrt\[\]\\.^-])+\]")

_SURROGATES = range(0xD800, 0xE000)


def _tokenize_pattern(pattern: str) -> Iterator[str]:
    """Split a pattern into single characters, escape sequences and bracketed character classes."""
    atom, depth = "", 0
    for token in _TOKEN.findall(pattern):
        atom += token
        depth += token.startswith("[") - (token == "]" and depth > 0)
        if not depth:
            yield atom
            atom = ""


@cache
def _expand_character_class(character_set: str) -> str:
    """Expand a Java-specific character class into the explicit code point ranges it matches."""
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if n not in _SURROGATES
    )
    range_regex = f"(?=({character_set}))({character_set})++|(?s:.)"
    matcher = (
        SparkSession.active()
        ._jvm.java.util.regex.Pattern.compile(range_regex)
        .matcher(all_chars)
    )
    bounds = [f"\\x{{{ord(character):x}}}" for character in matcher.replaceAll("$1$2")]
    ranges = "".join(map("-".join, zip(bounds[::2], bounds[1::2], strict=True)))
    return f"[{ranges}]" if ranges else r"[^\x00-\x{10ffff}]"


def _translate_to_re2(atom: str) -> str:
    if atom in ("$", r"\Z"):
        return r"(?:\n?\z)"
    if _CHARACTER_SET.match(atom) and not _PLAIN_SET.fullmatch(atom):
        return _expand_character_class(atom)
    return atom


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches anywhere in ``text``.

    ``$`` matches at the end or before a trailing newline. Raises ``ValueError`` if the pattern
    repeats a group and also uses lookarounds or backreferences, which prevent linear-time matching.
    """
    atoms = list(_tokenize_pattern(pattern))
    if not any(
        atom == ")" and next_atom in ("*", "+", "{")
        for atom, next_atom in pairwise(atoms)
    ):
        return text.rlike(f"(?d){pattern}")
    re2_pattern = "".join(map(_translate_to_re2, atoms))

    def search(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, re2_pattern)

    try:
        search(pa.array([""]))
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"{pattern!r} cannot be matched in linear time: {error}"
        ) from error
    return arrow_udf(search, "boolean")(text)
