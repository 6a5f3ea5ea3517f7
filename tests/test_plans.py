"""Regression tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.cleaning.losses import get_rejected_records
from shelfline.plans.cleaning.products import clean_products
from shelfline.plans.history.stock import stockout_spells
from shelfline.plans.quality.gate import validate_raw_feed
from shelfline.plans.quality.offenders import top_unexpected_values
from shelfline.plans.quality.rule_suites import run_rule_suites
from shelfline.plans.reports.assortment import top_rated_per_category
from shelfline.sources.raw_zone import parse_lines
from shelfline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_cleaning_uses_partial_aggregation_one_shuffle_and_no_python_udfs(
    spark, odd_dir, plan_of
):
    plan = plan_of(clean_products(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan and "Python" not in plan


def test_get_rejected_records_shuffles_once(spark, odd_dir, plan_of):
    plan = plan_of(get_rejected_records(read_table(spark, odd_dir, "raw_products")))
    assert plan.count("Exchange") == 1


def test_raw_feed_checks_share_one_column_pruned_scan(spark, odd_dir, plan_of):
    plan = plan_of(validate_raw_feed(spark, odd_dir))
    assert get_scanned_columns(plan) == [{"dt", "id", "price", "category"}]


def test_all_configured_rules_share_one_scan(spark, odd_dir, plan_of):
    assert len(get_scanned_columns(plan_of(run_rule_suites(spark, odd_dir)))) == 1


def test_daily_deduplication_scans_only_required_columns(spark, odd_dir, plan_of):
    plan = plan_of(stockout_spells(spark, odd_dir))
    assert get_scanned_columns(plan) == [{"dt", "id", "price", "stock"}]
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("job", [top_rated_per_category, top_unexpected_values])
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, odd_dir)))


def test_json_is_parsed_in_one_plan_node(spark, odd_dir, plan_of):
    plan = plan_of(
        parse_lines(read_table(spark, odd_dir, "raw_lines")).where("price > '1'")
    )
    assert sum("from_json" in node for node in plan.splitlines()) == 1


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, join_strategy):
    lookup = LookupTable.store(
        spark.range(9).withColumn("name", lit("x" * 100)), ["id"]
    )
    assert lookup.n_bytes > 900
    is_broadcast = "BroadcastExchange" in plan_of(lookup.attach_to(spark.range(99)))
    assert is_broadcast == (join_strategy == "broadcast")
