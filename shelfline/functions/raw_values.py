"""Parse raw strings as numbers and dates. Invalid input returns null, with or without ANSI mode.

Spark's casts accept more than the feed's grammar (``1d``, ``inf``, ``2025-1``), so each cast is
guarded by a regex. This also avoids the cost of a cast exception for every invalid row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_INTEGER = r"[+-]?[0-9]+(?:\.[0-9]*)?"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def whole_number(text: Column) -> Column:
    """Parse a bigint, truncating any fraction. No intermediate double is used, so it is exact."""
    return when(
        _matches_fully(text, _INTEGER), substring_index(text, ".", 1).try_cast("bigint")
    )


def decimal_number(text: Column) -> Column:
    """Parse a double with optional sign, fraction and exponent, or NaN, Infinity or -Infinity."""
    return when(_matches_fully(text, _DECIMAL), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return when(_matches_fully(text, _DATE), text.try_cast("date"))


def has_fraction(text: Column) -> Column:
    """Return whether ``text`` has a nonzero fractional part: ``12.7``, but not ``12.0``."""
    return text.rlike(r"\.0*[1-9]")


PARSERS = {"bigint": whole_number, "double": decimal_number, "date": iso_date}
