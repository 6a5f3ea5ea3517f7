"""Small test cases with hand-calculated expected results, independent of any SQL."""

from math import inf, nan

import pytest

from shelfline.plans.cleaning.labels import canonical_brands
from shelfline.plans.cleaning.losses import audit_row_counts, rejected_records
from shelfline.plans.history.presence import snapshot_change_feed
from shelfline.plans.history.stock import stockout_spells
from shelfline.plans.history.versions import product_version_history
from shelfline.plans.ingest.field_drift import infer_raw_schema
from shelfline.plans.ingest.page_audits import page_fetch_audit, page_overlap_ids
from shelfline.plans.loading.consistency import reconcile_staged_with_warehouse
from shelfline.plans.loading.external import load_external_warehouse
from shelfline.plans.quality.prices import price_distribution_drift
from shelfline.plans.quality.profiles import column_profile
from shelfline.plans.reports.price_index import category_price_index
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, item, line, page, product, record
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, columns: str, **tables) -> list:
        return (
            job(spark, write_tables(tmp_path, tables)).select(columns.split()).collect()
        )

    return run_job


def test_page_fetch_audit(run):
    api_pages = [
        page(item(1), item(2), page_limit=2),
        page(item(3), page_skip=2, page_limit=2),
        page(page_skip=4, body="{}"),
        page(page_skip=6, body="<html>"),
        page(item(4), page_skip=8, http_status=503),
        page(page_skip=10, http_status=None, body=None, elapsed_ms=30_000),
        page(attempt=2, body='{"products": [{"id": 1, "x": 1, "x": 2}, 7, {"id": 2}]}'),
    ]
    columns = """attempt n_pages n_timeouts n_http_errors n_invalid_bodies
        n_records n_empty n_short slowest_ms first_bad_skip"""
    expected = [(1, 6, 1, 1, 1, 3, 1, 1, 30_000, 6), (2, 1, 0, 0, 0, 3, 0, 1, 10, None)]
    assert_same_rows(run(page_fetch_audit, columns, api_pages=api_pages), expected)


def test_page_overlap_ids(run):
    edge_case_body = '{"products": [{"id": "007", "x": 1, "x": 2}, 7, {"id": 2}]}'
    api_pages = [
        page(item(7), item(7), item(1), item(1)),
        page(page_skip=100, body=edge_case_body),
    ]
    actual = run(
        page_overlap_ids,
        "id n_pages n_copies first_skip last_skip",
        api_pages=api_pages,
    )
    assert_same_rows(actual, [(7, 2, 3, 0, 100)])


def test_infer_raw_schema(run):
    json_lines = [
        '{"a": 1, "b": 1, "c": 1, "d": null, "e": [], "f": {}, "g": true, "h": 1e2}',
        '{"a": "x", "a": -2, "b": 9223372036854775808, "c": "1", "e": null, "A": 1.0}',
        '{"a": "cut',
    ]
    columns = "field_name inferred_type n_present n_null"
    expected = [("a", "long", 2, 0), ("b", "double", 2, 0), ("c", "string", 2, 0)]
    expected += [("d", "string", 1, 1), ("e", "array", 2, 1), ("f", "struct", 1, 0)]
    expected += [("g", "boolean", 1, 0), ("h", "double", 1, 0), ("A", "double", 1, 0)]
    assert_same_rows(
        run(infer_raw_schema, columns, raw_lines=list(map(line, json_lines))), expected
    )


_LOSSY_RECORDS = [
    *[record("1", price="5")] * 2,
    record("2", price="5"),
    record("02", price="9", stock="-1"),
    record("3", price="2 kg"),
    record("4", price="NaN"),
]


def test_audit_row_counts(run):
    columns = (
        "raw_rows duplicate_rows bad_price_rows bad_stock_rows clean_rows lost_ids"
    )
    actual = run(audit_row_counts, columns, raw_products=_LOSSY_RECORDS)
    assert_same_rows(actual, [(6, 2, 1, 1, 2, 1)])


def test_rejected_records(run):
    actual = run(rejected_records, "id price reason", raw_products=_LOSSY_RECORDS)
    duplicates = [(1, 5.0, "duplicate"), (2, 5.0, "duplicate")]
    assert_same_rows(
        actual, [*duplicates, (2, 9.0, "stock_negative"), (3, None, "price_missing")]
    )


def test_column_profile(run):
    price_title_pairs = [(1.0, "🌿"), (3.0, ""), (nan, None), (inf, None)]
    staged_rows = [
        product(price=price, title=title, weight=None)
        for price, title in price_title_pairs
    ]
    columns = "column_name n_rows n_missing n_distinct min_value max_value mean_value stddev_value"
    profiles = {
        row[0]: row[1:]
        for row in run(column_profile, columns, staged_products=staged_rows)
    }
    assert len(profiles) == 12
    assert profiles["price"] == (4, 2, 2, 1, 3, 2, 1)
    assert profiles["title"] == (4, 2, 2, 0, 1, 0.5, 0.5)
    assert profiles["weight"] == (4, 4, 0, None, None, None, None)


def test_price_distribution_drift(run):
    warehouse_rows = [
        product(price=99.0),
        *(product(price=price, dt=DAY_2) for price in (1, 2, 3, 4)),
    ]
    staged_rows = [product(price=price, dt=DAY_3) for price in (3, 3, nan)]
    staged_rows += [product(price=400, dt=DAY_4), product(category="new", dt=DAY_4)]
    tables = {"staged_products": staged_rows, "warehouse_products": warehouse_rows}
    assert_same_rows(
        run(
            price_distribution_drift, "dt category n_rows n_baseline distance", **tables
        ),
        [
            (DAY_3, "lights", 2, 4, 0.5),
            (DAY_4, "lights", 1, 4, 1.0),
            (DAY_4, "new", 1, 0, None),
        ],
    )


def test_reconcile_staged_with_warehouse(run):
    staged_rows = [
        product(None),
        product(3, tags=[]),
        product(4),
        product(5, rating=nan),
    ]
    warehouse_rows = [
        product(2),
        product(3, tags=None),
        product(4),
        product(4),
        product(5, rating=nan),
    ]
    tables = {
        "staged_products": staged_rows,
        "warehouse_products": [*warehouse_rows, product(dt=DAY_2)],
    }
    columns = """dt staged_rows warehouse_rows
        only_staged only_warehouse n_different n_repeated n_same"""
    expected = [(DAY_1, 4, 5, 1, 1, 1, 1, 1), (DAY_2, 0, 1, 0, 1, 0, 0, 0)]
    assert_same_rows(run(reconcile_staged_with_warehouse, columns, **tables), expected)


def test_snapshot_change_feed(run):
    warehouse_rows = [
        product(1),
        product(2),
        product(3),
        product(3, weight=9.0, dt=DAY_3),
    ]
    warehouse_rows += [
        product(1, price=5.0, dt=DAY_3),
        product(1, price=8.0, brand=None, dt=DAY_3),
    ]
    columns = "dt id prev_dt change_kind changed_fields old_price new_price"
    expected = [(DAY_1, n, None, "insert", None, None, 19.5) for n in (1, 2, 3)]
    expected += [(DAY_3, 1, DAY_1, "update", "brand,price", 19.5, 8.0)]
    expected += [(DAY_3, 2, DAY_1, "delete", None, 19.5, None)]
    assert_same_rows(
        run(snapshot_change_feed, columns, warehouse_products=warehouse_rows), expected
    )


def test_stockout_spells(run):
    warehouse_rows = [
        product(1, stock=0),
        product(1, stock=0, dt=DAY_3),
        product(1, stock=5, dt=DAY_4),
    ]
    warehouse_rows += [
        product(2, stock=0),
        product(2, stock=1),
        product(2, stock=0, dt=DAY_2),
    ]
    columns = "id start_dt end_dt n_snapshots n_days restock_dt restock_units"
    expected = [(1, DAY_1, DAY_3, 2, 3, DAY_4, 5), (2, DAY_2, DAY_2, 1, 1, None, None)]
    assert_same_rows(
        run(stockout_spells, columns, warehouse_products=warehouse_rows), expected
    )


def test_category_price_index(run):
    prices = {DAY_1: [1, 1, 0], DAY_2: [2, 8, 5, 1000], DAY_4: [1]}
    warehouse_rows = [
        product(n, price=x, dt=day) for day in prices for n, x in enumerate(prices[day])
    ]
    assert_same_rows(
        run(
            category_price_index,
            "dt n_matched day_ratio price_index",
            warehouse_products=warehouse_rows,
        ),
        [(DAY_1, 0, 1.0, 100.0), (DAY_2, 2, 4.0, 400.0), (DAY_4, 1, 0.5, 200.0)],
    )


def test_product_version_history(run):
    prices = {DAY_1: 1.0, DAY_2: 2.0, DAY_3: 2.0, DAY_4: 1.0}
    warehouse_rows = [product(price=price, dt=day) for day, price in prices.items()]
    columns = "version_no price valid_from valid_to n_days"
    expected = [
        (1, 1.0, DAY_1, DAY_2, 1),
        (2, 2.0, DAY_2, DAY_4, 2),
        (3, 1.0, DAY_4, None, 1),
    ]
    assert_same_rows(
        run(product_version_history, columns, warehouse_products=warehouse_rows),
        expected,
    )


def test_canonical_brands(run):
    warehouse_rows = [
        product(n, brand=name)
        for n, name in enumerate(["ΟΔΟΣ Α", "ΟΔΟΣΑ", "ΟΔΟΣΑ", "--"])
    ]
    assert_same_rows(
        run(
            canonical_brands, "brand canonical_brand", warehouse_products=warehouse_rows
        ),
        [("ΟΔΟΣ Α", "ΟΔΟΣΑ"), ("ΟΔΟΣΑ", "ΟΔΟΣΑ"), ("--", "Unknown")],
    )


def test_load_external_warehouse(run):
    staged_rows = [product(1), product(2, price=nan), product(rating=None, dt=DAY_2)]
    columns = "dt status staged_rows non_finite_rows loaded_rows"
    expected = [(DAY_1, "refused", 2, 1, 0), (DAY_2, "loaded", 1, 0, 1)]
    assert_same_rows(
        run(load_external_warehouse, columns, staged_products=staged_rows), expected
    )
