"""Evaluate check suites that are configured in a table rather than in code."""

from functools import reduce
from itertools import islice

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import bool_and, broadcast, col, lit, when
from pyspark.sql.types import NumericType, StringType, StructType

from shelfline.frames import small_frame
from shelfline.functions.patterns import matches
from shelfline.operators import checks
from shelfline.operators.checks import Check, CheckSuite
from shelfline.schemas import BOOLEAN, INT, LONG, TEXT, struct_of
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table

# Each rule adds a column to a single aggregation, so rules are evaluated in batches of this size.
RULES_PER_SCAN = 500


def _is_valid_pattern(spark: SparkSession, pattern: str | None) -> bool:
    if pattern is None:
        return False
    try:
        spark.sql(
            "SELECT text RLIKE :p FROM VALUES ('') t(text)", {"p": pattern}
        ).collect()
        matches(lit(""), pattern)
    except (PySparkException, ValueError):
        return False
    return True


def rule_as_check(spark: SparkSession, rule: Row, schema: StructType) -> Check | None:
    """Convert a rule to a ``Check``, or return None if it cannot be applied to ``schema``."""
    if rule.check_kind == "row_count":
        return checks.row_count(rule.min_value, rule.max_value)
    column = {field.name.lower(): field for field in schema}.get(
        (rule.column_name or "").lower()
    )
    if column is None:
        return None
    match rule.check_kind, column.dataType:
        case "not_null", _:
            return checks.not_null(column.name)
        case "unique", _:
            return checks.unique(column.name)
        case "between", NumericType():
            return checks.between(column.name, rule.min_value, rule.max_value)
        case "regex", StringType() if _is_valid_pattern(spark, rule.regex_text):
            return checks.regex(column.name, rule.regex_text)
    return None


def _evaluate_in_one_scan(df: DataFrame, rules: list[Row]) -> DataFrame:
    spark = df.sparkSession
    compiled_checks = [rule_as_check(spark, rule, df.schema) for rule in rules]

    # Invalid rules map to check 0, a placeholder that only provides the daily row count.
    suite = CheckSuite([checks.row_count(), *filter(None, compiled_checks)], by=["dt"])
    rule_lookup = small_frame(
        spark,
        [
            (
                suite.checks.index(check) if check else 0,
                rule.rule_id,
                rule.suite_name,
                bool(check),
            )
            for rule, check in zip(rules, compiled_checks, strict=True)
        ],
        struct_of(check_no=INT, rule_id=LONG, suite_name=TEXT, applies=BOOLEAN),
    )
    outcome = when(~col("applies"), "invalid").when(col("success"), "passed")
    return (
        suite.report(suite.tally(df))
        .join(broadcast(rule_lookup), "check_no")
        .withColumn("outcome", outcome.otherwise("failed"))
        .select(
            "dt",
            "rule_id",
            "suite_name",
            "outcome",
            "element_count",
            "unexpected_count",
        )
    )


def evaluate_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate any number of rules in batches and return one row per day and rule.

    Rules that cannot be applied are reported as ``invalid``.
    """
    rule_iter = rules.toLocalIterator()
    batch_reports = []
    report = _evaluate_in_one_scan(df, list(islice(rule_iter, RULES_PER_SCAN)))
    while rule_batch := list(islice(rule_iter, RULES_PER_SCAN)):
        batch_reports.append(materialize(report))
        report = _evaluate_in_one_scan(df, rule_batch)
    suite_passes = bool_and(col("outcome") == "passed").over(
        Window.partitionBy("dt", "suite_name")
    )
    return reduce(DataFrame.union, batch_reports, report).withColumn(
        "suite_passes", suite_passes
    )


def run_rule_suites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ``quality_rules`` against every day of ``staged_products``."""
    staged = read_table(spark, sf_dir, "staged_products")
    return evaluate_rules(staged, read_table(spark, sf_dir, "quality_rules"))
