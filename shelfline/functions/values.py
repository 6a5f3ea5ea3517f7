"""Small predicates and aggregates over typed values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    to_date,
    unix_date,
    when,
)


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Return whether ``number`` is finite and greater than zero; false for null."""
    return coalesce((number > 0) & (number < math.inf), lit(False))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp ``number`` to the range from ``low`` to ``high``."""
    return greatest(lit(low), least(lit(high), number))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def to_epoch_day(day: Column | str) -> Column:
    """Convert a ``YYYY-MM-DD`` string to days since the Unix epoch, for window range frames."""
    return unix_date(to_date(day))
