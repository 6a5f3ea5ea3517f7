"""Infer additional data quality rules from historical loads.

A single violating row fails a check, so a column rule is only suggested if all historical rows
satisfy it. The output has the rule table's columns and can be appended to it directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    median,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from shelfline.functions.values import is_finite
from shelfline.operators import checks
from shelfline.schemas import QUALITY_RULE
from shelfline.sources.tables import read_table

SUITE_NAME = "suggested"

# Range and row-count bounds are widened by this factor to allow for growth.
HEADROOM_FACTOR = 2

# Candidate patterns, from strictest to loosest: a lower-case code, words, trimmed printable
# ASCII, and single-line text without tabs.
PATTERNS = (
    r"^[a-z_]+$",
    r"^[A-Za-z0-9_\- ]+$",
    r"^[!-~]([ -~]*[!-~])?$",
    r"^[^\t\r\n]*$",
)


def _build_rule_candidate(
    kind: str,
    column: str | None,
    is_satisfied: Column,
    n_observed: Column,
    low: Column | None = None,
    high: Column | None = None,
    pattern: Column | None = None,
) -> Column:
    return struct(
        lit(kind).alias("check_kind"),
        lit(column).cast("string").alias("column_name"),
        lit(low).cast("double").alias("min_value"),
        lit(high).cast("double").alias("max_value"),
        lit(pattern).cast("string").alias("regex_text"),
        n_observed.alias("n_observed"),
        (is_satisfied & (n_observed > 0)).alias("holds"),
    )


def _suggest_not_null_rule(column: str) -> Column:
    return _build_rule_candidate(
        "not_null", column, count(column) == count("*"), count("*")
    )


def _suggest_range_rule(column: str) -> Column:
    min_value = F.min(column).cast("double")
    max_value = F.max(column).cast("double")
    return _build_rule_candidate(
        "between",
        column,
        is_finite(min_value) & is_finite(max_value),
        count(column),
        low=least(min_value * HEADROOM_FACTOR, lit(0)),
        high=greatest(max_value * HEADROOM_FACTOR, lit(0)),
    )


def _suggest_regex_rule(column: str) -> Column:
    matching_patterns = [
        when(~bool_or(checks.regex(column, p).violation()), p) for p in PATTERNS
    ]
    strictest = coalesce(*matching_patterns)
    return _build_rule_candidate(
        "regex", column, strictest.isNotNull(), count(column), pattern=strictest
    )


def infer_rules(history: DataFrame) -> DataFrame:
    """Infer not-null, range, regex and row-count rules, each with its observation count."""
    fields = [field for field in history.schema if field.name != "dt"]
    numeric_columns = [
        f.name for f in fields if isinstance(f.dataType, NumericType) and f.name != "id"
    ]
    column_rules = array(
        *(_suggest_not_null_rule(field.name) for field in fields),
        *(_suggest_range_rule(name) for name in numeric_columns),
        *(
            _suggest_regex_rule(f.name)
            for f in fields
            if isinstance(f.dataType, StringType)
        ),
    )
    # The median is robust to the partial and duplicated loads that this rule should catch.
    median_count = median("count")
    row_count_rule = _build_rule_candidate(
        "row_count",
        None,
        lit(True),
        count("*"),
        ceil(median_count / HEADROOM_FACTOR),
        median_count * HEADROOM_FACTOR,
    )
    candidates = history.agg(column_rules.alias("rules")).unionByName(
        history.groupBy("dt").count().agg(array(row_count_rule).alias("rules"))
    )
    return candidates.select(inline("rules")).where("holds").drop("holds")


def suggest_rules(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Return inferred rules that are not already covered by an existing rule.

    A covering rule has the same kind, column and pattern, and a range that is at least as strict.
    """
    inferred = infer_rules(history).alias("learned")
    existing = rules.alias("known")
    is_covered = expr("""
        learned.check_kind = known.check_kind
        AND (learned.column_name IS NULL OR learned.column_name = lower(known.column_name))
        AND (learned.min_value IS NULL OR known.min_value >= learned.min_value)
        AND (learned.max_value IS NULL OR known.max_value <= learned.max_value)
        AND (learned.regex_text IS NULL OR known.regex_text = learned.regex_text)
        """)
    max_rule_id = rules.agg(F.max("rule_id")).first()[0] or 0
    suite_window = Window.partitionBy("suite_name").orderBy("check_kind", "column_name")
    return (
        inferred.join(existing, is_covered, "left_anti")
        .withColumn("suite_name", lit(SUITE_NAME))
        .withColumn(
            "rule_id", row_number().over(suite_window).cast("long") + max_rule_id
        )
        .select(*QUALITY_RULE.names, "n_observed")
    )


def suggest_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rules that hold in ``warehouse_products`` and that ``quality_rules`` lacks."""
    history = read_table(spark, sf_dir, "warehouse_products")
    return suggest_rules(history, read_table(spark, sf_dir, "quality_rules"))
