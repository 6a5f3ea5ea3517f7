"""Tests for the state that merge and repair jobs persist, beyond the rows they return."""

import pytest

from shelfline.operators.days import distinct_days, is_in_days
from shelfline.plans.cleaning.incremental import IncrementalCleanZone
from shelfline.plans.cleaning.labels import repair_categories
from shelfline.plans.cleaning.losses import REJECTED_RECORD, write_rejects
from shelfline.plans.cleaning.price_units import rescale_prices
from shelfline.plans.cleaning.products import clean_records
from shelfline.plans.history.versions import BackfillError, HistoryTable
from shelfline.plans.loading.consistency import deduplicate_warehouse
from shelfline.plans.loading.current import (
    get_current_catalog,
    merge_into_catalog,
    seed_catalog,
)
from shelfline.plans.quality.offenders import QUARANTINED_PRODUCT, load_valid_rows
from shelfline.plans.quality.rule_suggestions import suggest_rules
from shelfline.plans.quality.rule_suites import evaluate_rules
from shelfline.schemas import QUALITY_RULE
from shelfline.scratch import materialize
from shelfline.sources.clean_zone import scan_clean_days, write_clean_days
from shelfline.sources.partitions import scan_partitions
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import load_table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    list_data_files,
    make_df,
    product,
    products,
    record,
    make_records_df,
    values,
)
from tests.comparing import assert_same_rows


def test_invalid_record_still_supersedes_lower_ranked_duplicates(spark, stores):
    zone = IncrementalCleanZone(stores.clean)
    zone.merge(make_records_df(spark, record(price="5"), record(dt=DAY_2)))
    day_2_files = list_data_files(zone.root, DAY_2)

    for price, stock, expected_prices in (
        ("9", "-1", []),
        ("7", "1", []),
        ("10", "1", [10.0]),
    ):
        assert zone.merge(make_records_df(spark, record(price=price, stock=stock))) == [
            DAY_1
        ]
        assert (
            values(scan_clean_days(spark, zone.root, [DAY_1]), "price")
            == expected_prices
        )
    assert list_data_files(zone.root, DAY_2) == day_2_files


def test_rejects_match_records_dropped_by_cleaning(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "raw_products").repartition(4)
    n_rejects = write_rejects(raw_df, str(tmp_path))
    valid_df = raw_df.exceptAll(
        scan_partitions(spark, str(tmp_path), REJECTED_RECORD).drop("reason")
    )
    clean_rows = clean_records(raw_df).collect()
    assert raw_df.count() - n_rejects == valid_df.count() == len(clean_rows)
    assert_same_rows(clean_records(materialize(valid_df)).collect(), clean_rows)


def test_category_repair_is_idempotent_and_preserves_other_data(spark, stores):
    rows = [product(1, category="Bed & Bäth"), product(2), product(dt=DAY_2)]
    write_clean_days(products(spark, *rows), stores.clean)
    day_2_files = list_data_files(stores.clean, DAY_2)

    assert values(repair_categories(spark, stores.clean), "repaired_category") == [
        "Bed B th"
    ]
    expected = products(spark, product(1, category="Bed B th"), *rows[1:])
    assert_same_rows(scan_clean_days(spark, stores.clean).collect(), expected.collect())
    assert list_data_files(stores.clean, DAY_2) == day_2_files
    assert repair_categories(spark, stores.clean).isEmpty()


def test_rescales_category_priced_in_cents_but_not_single_outlier(spark):
    warehouse_df = products(spark, *(product(n, price=2.0) for n in range(4)))
    rows_in_cents = [product(n, price=210.0, dt=DAY_2) for n in (0, 1, 2, 99)]
    rows_with_outlier = [
        product(n, price=2.0 if n else 200.0, dt=DAY_3) for n in range(4)
    ]
    actual = rescale_prices(
        products(spark, *rows_in_cents, *rows_with_outlier), warehouse_df
    )
    assert values(actual, "dt", "id", "corrected_price") == [
        (DAY_2, n, 2.1) for n in (0, 1, 2, 99)
    ]


def test_every_row_is_either_loaded_or_quarantined(
    spark, stores, tmp_path, join_strategy
):
    def load(*rows):
        load_valid_rows(products(spark, *rows), stores.warehouse, str(tmp_path))
        quarantine_df = scan_partitions(spark, str(tmp_path), QUARANTINED_PRODUCT)
        return values(stores.warehouse.read(spark), "id"), values(
            quarantine_df, "id", "failed_checks"
        )

    rows = product(1), product(2), product(2, price=2e6), product(None)
    expected = [1], [(None, "not_null"), (2, "between,unique"), (2, "unique")]
    assert load(*rows) == load(*rows) == expected
    assert load(product(1, category="")) == ([], [(1, "regex")])
    assert load(product(1)) == ([1], [])


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, stores):
    rows = product(price=1.0), product(price=2.0), product(price=2.0), product(dt=DAY_2)
    load_table(products(spark, *rows), stores.warehouse)
    day_2_files = list_data_files(stores.warehouse.location, DAY_2)

    assert deduplicate_warehouse(spark, stores.warehouse) == {DAY_1: 2}
    assert deduplicate_warehouse(spark, stores.warehouse) == {}
    assert values(stores.warehouse.read(spark), "dt", "price") == [
        (DAY_1, 2.0),
        (DAY_2, 19.5),
    ]
    assert list_data_files(stores.warehouse.location, DAY_2) == day_2_files


def test_catalog_merge_is_idempotent(spark, tmp_path):
    catalog = get_current_catalog(str(tmp_path))
    seed_catalog(catalog, products(spark, *(product(n, dt=DAY_2) for n in (1, 2, 3))))
    staged_df = products(
        spark,
        product(1, price=1.0),
        product(2, price=2.0, dt=DAY_2),
        product(3, price=2e6, is_price_reasonable=False, dt=DAY_3),
        product(4, price=4.0),
    )
    for _ in range(2):
        merge_into_catalog(catalog, staged_df)
        assert values(catalog.read(spark), "id", "price") == [
            (1, 19.5),
            (2, 2),
            (3, 19.5),
            (4, 4),
        ]


def test_incremental_history_matches_full_build(spark, odd_dir, tmp_path):
    warehouse_df = read_table(spark, odd_dir, "warehouse_products")
    unchanged_df = products(
        spark, *(product(500, dt=day) for day in distinct_days(warehouse_df))
    )
    warehouse_df, days = warehouse_df.unionByName(unchanged_df), distinct_days(
        warehouse_df
    )
    full_history, incremental_history = (
        HistoryTable(str(tmp_path / name)) for name in ("once", "steps")
    )
    full_history.merge(warehouse_df)
    for batch_days in (days[:1], days[1:5], days[3:5], days[5:]):
        incremental_history.merge(warehouse_df.where(is_in_days(batch_days)))
    assert_same_rows(
        incremental_history.read(spark).collect(), full_history.read(spark).collect()
    )
    assert values(incremental_history.read(spark).where("id = 500"), "n_days") == [
        len(days)
    ]


def test_backfill_raises_and_leaves_history_unchanged(spark, tmp_path):
    history = HistoryTable(str(tmp_path))
    history.merge(products(spark, product(), product(dt=DAY_3)))
    with pytest.raises(BackfillError, match=DAY_2):
        history.merge(products(spark, product(price=1.0, dt=DAY_2), product(dt=DAY_4)))
    assert values(history.read(spark), "price", "n_days") == [(19.5, 2)]


def test_closed_versions_are_archived_once(spark, tmp_path):
    history = HistoryTable(str(tmp_path))
    archived_files = set()
    for price, day in enumerate([DAY_1, DAY_2, DAY_3, DAY_4]):
        history.merge(products(spark, product(price=price, dt=day)))
        assert archived_files <= (
            archived_files := set(tmp_path.glob("closed/*/part-*"))
        )
    assert values(history.recent.read(spark), "version_no") == [3, 4]
    assert values(history.read(spark), "version_no") == [1, 2, 3, 4]


def test_suite_result_combines_rules_across_scans(spark, monkeypatch):
    monkeypatch.setattr("shelfline.plans.quality.rule_suites.RULES_PER_SCAN", 2)
    base_rule = {"suite_name": "s", "check_kind": "between", "column_name": "stock"}
    rules_df = make_df(
        spark,
        [base_rule | {"rule_id": n, "min_value": n} for n in range(4, 9)],
        QUALITY_RULE,
    )
    report = values(
        evaluate_rules(products(spark, product()), rules_df), "outcome", "suite_passes"
    )
    assert report == [("failed", False)] + [("passed", False)] * 4


def test_invalid_regex_does_not_block_other_rules(spark):
    base_rule = {"suite_name": "s", "check_kind": "regex", "column_name": "Title"}
    rules = [
        base_rule | {"rule_id": n, "regex_text": pattern}
        for n, pattern in ((1, "(lamp"), (2, "mp$"))
    ]
    report = evaluate_rules(
        products(spark, product()), make_df(spark, rules, QUALITY_RULE)
    )
    assert values(report, "rule_id", "outcome", "suite_passes") == [
        (1, "invalid", False),
        (2, "passed", False),
    ]


def test_suggested_rules_pass_on_history_and_are_not_suggested_twice(spark, data_dir):
    history_df = read_table(spark, f"{data_dir}/sf0.001", "warehouse_products")
    rules_df = read_table(spark, f"{data_dir}/sf0.001", "quality_rules")
    suggested_df = materialize(
        suggest_rules(history_df, rules_df).select(QUALITY_RULE.names)
    )
    assert set(values(suggested_df, "check_kind")) >= {
        "not_null",
        "between",
        "regex",
        "row_count",
    }
    column_rules_df = suggested_df.where("check_kind != 'row_count'")
    assert set(values(evaluate_rules(history_df, column_rules_df), "outcome")) == {
        "passed"
    }
    assert suggest_rules(history_df, rules_df.unionByName(suggested_df)).isEmpty()
