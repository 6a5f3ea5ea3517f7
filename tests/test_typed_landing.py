"""Tests that raw zone ingestion preserves JSON types, using synthetic edge-case JSON."""

import json

from shelfline.plans.ingest.extract import extract_days
from shelfline.plans.ingest.reconciliation import compare_with_raw, is_discrepancy
from shelfline.schemas import API_RECORD, SOURCE_NAME
from shelfline.sources.raw_zone import scan_raw_verbatim
from tests.builders import (
    DAY_1,
    DAY_2,
    list_data_files,
    item,
    page,
    pages,
    read_stored_lines,
    values,
)
from tests.test_json_reading import JsonFuzzer


def exactly(text: str):
    """Parse JSON, representing each number as a 1-tuple of its original text."""
    return json.loads(text, parse_int=lambda n: (n,), parse_float=lambda n: (n,))


def make_products_page(*elements: str, **overrides) -> dict:
    return page(body=f'{{"products": [{", ".join(elements)}]}}', **overrides)


def test_extract_preserves_json_types_values_and_literals(spark, stores):
    fuzzer = JsonFuzzer(5)
    payloads = [fuzzer.listed(fuzzer.member, "{}") for _ in range(300)]
    payloads += [
        r'{"id": -0, "price": 1.50, "rating": "1.50", "stock": 1E+2, "weight": 1e400}',
        r'{"title": ":7:", "brand": "7:", "category": "[a]", "tags": {"1": [2.0, ":", {}]}}',
        r'{"title": "Ü \"軽\" \\\n", "dimensions": [true, null, "-1"], "id": 1, "id": null}',
    ]
    extract_days(
        pages(
            spark,
            make_products_page(*payloads),
            make_products_page("7", r'"{}"', "[]", *payloads),
        ),
        stores.raw,
    )

    metadata = {"created_at": DAY_1, "source": SOURCE_NAME}
    expected = [
        {key: exactly(text).get(key) for key in API_RECORD.names} | metadata
        for text in payloads
    ]
    raw_lines = read_stored_lines(stores.raw)
    assert sorted(repr(exactly(text)) for text in raw_lines) == sorted(
        map(repr, expected * 2)
    )
    assert any(r'"Ü \"軽\" \\\n"' in text for text in raw_lines)
    assert values(
        scan_raw_verbatim(spark, stores.raw).dropna(subset="price"), "price"
    ) == [
        "1.50",
        "1.50",
    ]


def test_rerun_overwrites_populated_and_empty_partitions(spark, stores):
    for _ in range(2):
        extract_days(pages(spark, page(item()), page(dt=DAY_2)), stores.raw)
    assert len(read_stored_lines(stores.raw)) == 1
    assert [path.suffixes[-2:] for path in list_data_files(stores.raw)] == [
        [".json", ".gz"]
    ] * 2


def test_reconciliation_counts_values_by_field_and_type(spark, stores):
    pages_df = pages(
        spark,
        make_products_page(
            '{"price": 1.5, "dimensions": {"width": "x", "width": 2, "other": 1}}',
            '{"price": "gone", "price": 1.50, "dimensions": "{}", "dimensions.width": 3}',
            '{"price": "1.5", "dimensions": {"width": null}}',
            '{"Price": 1}',
            "7",
        ),
    )
    extract_days(pages_df, stores.raw)
    report = compare_with_raw(pages_df, stores.raw)
    assert values(
        report.where("field_name RLIKE 'price|dimensions'"), *report.columns[1:]
    ) == [
        ("dimensions", "null", 0, 1, None),
        ("dimensions", "object", 2, 2, None),
        ("dimensions", "string", 1, 1, 1),
        ("dimensions.width", "null", 1, 1, None),
        ("dimensions.width", "number", 1, 1, 1),
        ("price", "null", 0, 1, None),
        ("price", "number", 2, 2, 2),
        ("price", "string", 1, 1, 1),
    ]
    assert report.where(is_discrepancy()).isEmpty()


def test_reconciliation_reports_mismatches_between_pages_and_raw_files(spark, stores):
    extract_days(pages(spark, page(item(price="19.5"))), stores.raw)
    report = compare_with_raw(pages(spark, page(item())), stores.raw).where(
        is_discrepancy()
    )
    assert values(report, "field_name", "json_type", "n_sent", "n_landed") == [
        ("price", "number", 1, 0),
        ("price", "string", 0, 1),
    ]
