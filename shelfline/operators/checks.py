"""Data-quality checks, evaluated together in a single scan of only the referenced columns.

Bounds are inclusive and optional. Null values only fail ``not_null``. A column check fails if any
row violates it, so column checks pass on empty input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnan, lit, struct, when

from shelfline.functions.patterns import matches
from shelfline.functions.values import sum_or_zero

ROW_CHECK_KINDS = ("not_null", "between", "regex")


class QualityError(Exception):
    """Raised when a batch fails validation. ``report`` has one row per check, passed or failed."""

    def __init__(self, report: Sequence[Row]):
        self.report = list(report)
        failures = [
            (
                f"{row.check_name}({row.column_name}): {row.unexpected_count} unexpected"
                if row.column_name
                else f"{row.check_name}: {row.element_count} rows"
            )
            for row in report
            if not row.success
        ]
        super().__init__("failed checks: " + "; ".join(failures))


@dataclass(frozen=True)
class Check:
    """A single data-quality expectation. Create instances with the factory functions below."""

    kind: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    pattern: str | None = None

    def admits(self, value: Column) -> Column:
        """Return a predicate that is true when ``value`` is within the bounds."""
        in_bounds = lit(True)
        if self.low is not None:
            in_bounds &= value >= _normalise_bound(self.low)
        if self.high is not None:
            in_bounds &= value <= _normalise_bound(self.high)
        return in_bounds

    def violation(self) -> Column:
        """Return a non-null predicate that is true for failing rows. Row-level checks only."""
        if self.kind not in ROW_CHECK_KINDS:
            raise ValueError(f"a {self.kind} check does not apply to a single row")
        value = col(self.column)
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "between":
            return value.isNotNull() & (isnan(value) | ~self.admits(value))
        return value.isNotNull() & ~matches(value, self.pattern)


def _normalise_bound(bound: float) -> float:
    """Convert a whole-number bound to int so that comparisons with 64-bit values stay exact."""
    return int(bound) if abs(bound) < 2**63 and bound == int(bound) else bound


def not_null(column: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check("not_null", column)


def unique(column: str) -> Check:
    """Expect unique values. Every occurrence of a duplicate is unexpected, including the first."""
    return Check("unique", column)


def row_count(low: float | None = None, high: float | None = None) -> Check:
    """Expect the row count to be within the bounds."""
    return Check("row_count", low=low, high=high)


def between(column: str, low: float | None = None, high: float | None = None) -> Check:
    """Expect every value to be within the bounds. NaN always fails."""
    return Check("between", column, low, high)


def regex(column: str, pattern: str) -> Check:
    """Expect every value to contain a match for ``pattern``."""
    return Check("regex", column, pattern=pattern)


class CheckSuite:
    """A set of checks evaluated together for each group defined by the ``by`` columns.

    :meth:`tally` aggregates rows into counts, and :meth:`report` evaluates the checks against them.
    """

    def __init__(self, checks: Sequence[Check], by: Sequence[str] = ()):
        if not checks:
            raise ValueError("a suite needs at least one check")
        self.checks = list(checks)
        self.by = list(by)
        indexed = list(enumerate(dict.fromkeys(checks)))
        self._counters = {
            c: f"unexpected_{n}" for n, c in indexed if c.kind in ROW_CHECK_KINDS
        }
        self._keys = {c: f"key_{n}" for n, c in indexed if c.kind == "unique"}

    def tally(self, df: DataFrame) -> DataFrame:
        """Count rows and violations per group, and per value of each column that must be unique."""
        flags = df.select(
            *self.by,
            *(col(check.column).alias(name) for check, name in self._keys.items()),
            *(
                check.violation().cast("long").alias(name)
                for check, name in self._counters.items()
            ),
            lit(1).alias("n_rows"),
        )
        if len(self._keys) < 2:
            return flags.groupBy(*self.by, *self._keys.values()).agg(*self._sums())
        grouping_sets = [[*self.by, key] for key in self._keys.values()]
        return flags.groupingSets(grouping_sets, *self.by, *self._keys.values()).agg(
            *self._sums()
        )

    def report(self, counts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
        """Return one row per group and check. Groups in ``groups`` are reported even if empty."""
        if groups is not None:
            counts = counts.unionByName(
                groups.select(self.by), allowMissingColumns=True
            )
        # Each uniqueness check has its own grouping set, so every row is counted once per set.
        n_sets = max(1, len(self._keys))
        duplicate_count = when(col("n_rows") > 1, col("n_rows"))
        totals = counts.groupBy(*self.by).agg(
            *(
                expr(f"coalesce(sum({name}), 0) div {n_sets}").alias(name)
                for name in ("n_rows", *self._counters.values())
            ),
            *(
                sum_or_zero(when(col(key).isNotNull(), duplicate_count)).alias(key)
                for key in self._keys.values()
            ),
        )
        results = [self._verdict(n, check) for n, check in enumerate(self.checks)]
        return totals.select(*self.by, inline(array(*results)))

    def _sums(self) -> list[Column]:
        return [
            F.sum(name).alias(name) for name in ("n_rows", *self._counters.values())
        ]

    def _verdict(self, position: int, check: Check) -> Column:
        if check.kind == "row_count":
            unexpected = lit(None)
            success = check.admits(col("n_rows"))
        else:
            unexpected = col((self._counters | self._keys)[check])
            success = unexpected == 0
        return struct(
            lit(position).alias("check_no"),
            lit(check.kind).alias("check_name"),
            lit(check.column).cast("string").alias("column_name"),
            success.alias("success"),
            col("n_rows").alias("element_count"),
            unexpected.cast("long").alias("unexpected_count"),
        )


def validate_suite(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run all checks on ``df``, or on each ``by`` group, without stopping at the first failure.

    The report has the columns ``by``, check_name, column_name, success, element_count (the number
    of rows) and unexpected_count (null for ``row_count``).
    """
    suite = CheckSuite(checks, by)
    return suite.report(suite.tally(df), groups).drop("check_no")


def quality_gate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``df`` if it passes all checks; raise :class:`QualityError` otherwise."""
    report = validate_suite(df, checks).collect()
    if not all(row.success for row in report):
        raise QualityError(report)
    return df
