"""Text normalization for titles, brands, categories and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)


def join_tags(tags: Column | str) -> Column:
    """Join the non-null tags with ``|``; null for a null array."""
    return array_join(tags, "|")


def normalize_tags(tags: Column | str) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty ones."""
    normalized = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(normalized, lambda tag: tag != ""))


def word_set(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased.

    Tokens are extracted before lowercasing because some non-ASCII letters lowercase to ASCII.
    """
    words = regexp_extract_all(text, lit("[A-Za-z0-9]+"), 0)
    return array_distinct(transform(words, lambda word: lower(word)))


def title_key(title: Column | str) -> Column:
    """Lowercase the title, collapse whitespace and trim it."""
    return trim(regexp_replace(lower(title), r"[ \t\r\n]+", " "))


def brand_key(brand: Column | str) -> Column:
    """Lowercase the brand and keep only Unicode letters and digits.

    Sigma lowercases differently at the end of a word, so it is normalized to keep spacing from
    affecting the key.
    """
    return regexp_replace(translate(lower(brand), "ς", "σ"), r"[^\p{L}\p{Nd}]+", "")
