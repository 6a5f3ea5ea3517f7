"""Parsed records and field counts match Python's JSON parser. Edge-case JSON is synthetic."""

import json
import random
from collections import Counter
from math import inf

import pytest

from shelfline.plans.cleaning.products import clean_records
from shelfline.plans.ingest.field_drift import (
    summarise_field_types,
    infer_daily_schemas,
)
from shelfline.plans.ingest.malformed import find_malformed_lines
from shelfline.plans.ingest.pages import unnest_pages, with_page_size
from shelfline.plans.ingest.raw_files import compact_days, restore_raw_files
from shelfline.sources.raw_zone import parse_lines, scan_raw_jsonl, scan_raw_lines
from tests.builders import DAY_1, DAY_2, line, make_raw_lines_df, page, pages, values

_SCALARS = ["null", "7", "1.50", "1e400", '"1e400"', '""']
_SCALARS += [r'"{\"id\": 1}"', r'"[\"a\"]"', r'"a\": "']
_JSON_TYPE_NAMES = {
    str: "string",
    dict: "object",
    list: "array",
    bool: "boolean",
    type(None): "null",
}


class NumberLiteral(str):
    """The source text of an unquoted JSON number."""


def read(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_int=NumberLiteral, parse_float=NumberLiteral)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_fields(record: dict) -> tuple:
    tags = record.get("tags")
    dimensions = record.get("dimensions")
    return (
        record.get("id"),
        record.get("title"),
        tuple(tags) if isinstance(tags, list) else None,
        isinstance(dimensions, dict) and dimensions.get("width") is not None,
    )


def count_parsed_fields(df) -> Counter:
    return Counter(
        (
            row.id,
            row.title,
            None if row.tags is None else tuple(row.tags),
            row.dimensions is not None and row.dimensions.width is not None,
        )
        for row in df.collect()
    )


class JsonFuzzer(random.Random):
    """Generates JSON with duplicate keys, mismatched types and occasional corruption."""

    def listed(self, make_item, brackets: str) -> str:
        return (
            brackets[0]
            + ", ".join(make_item() for _ in range(self.randrange(6)))
            + brackets[1]
        )

    def scalar(self) -> str:
        return self.choice(_SCALARS)

    def anything(self) -> str:
        dimensions = self.listed(lambda: f'"width" : {self.scalar()}', "{}")
        return self.choice(
            [self.scalar(), "true", self.listed(self.scalar, "[]"), dimensions]
        )

    def member(self) -> str:
        key = self.choice(["id", "title", "tags", "dimensions", "extra"])
        return (
            f'"{key}": {self.scalar() if key in ("id", "title") else self.anything()}'
        )

    def element(self) -> str:
        record = self.listed(self.member, "{}")
        return self.choice([record] * 4 + [f"[{record}]", self.anything()])

    def page(self) -> str:
        def make_member() -> str:
            payload = (
                self.listed(self.element, "[]")
                if self.random() < 0.8
                else self.anything()
            )
            return f'"{self.choice(["products", "products", "other"])}": {payload}'

        return self.listed(make_member, "{}")

    def damaged(self, text: str) -> str:
        return self.choice(
            [text] * 6 + [f" {text} ", f"\ufeff{text}", text[:-1], text + text]
        )


@pytest.mark.parametrize("seed", range(2))
def test_parses_every_object_on_valid_pages(spark, seed):
    fuzzer = JsonFuzzer(seed)
    bodies = [fuzzer.damaged(fuzzer.page()) for _ in range(400)]
    payloads = [read(body).get("products") for body in bodies if read(body) is not None]
    payloads = [payload if isinstance(payload, list) else [] for payload in payloads]
    records = [
        element
        for payload in payloads
        for element in payload
        if isinstance(element, dict)
    ]

    pages_df = pages(spark, *(page(body=body) for body in bodies))
    valid_df = with_page_size(pages_df).where("page_size IS NOT NULL")
    assert values(valid_df, "page_size") == sorted(map(len, payloads))
    assert count_parsed_fields(unnest_pages(valid_df)) == Counter(
        map(expected_fields, records)
    )
    type_counts = Counter(
        (key, _JSON_TYPE_NAMES.get(type(x), "number"))
        for r in records
        for key, x in r.items()
    )
    drift = values(
        summarise_field_types(pages_df), "field_name", "json_type", "n_records"
    )
    assert {(key, json_type): n for key, json_type, n in drift} == type_counts


@pytest.mark.parametrize("seed", range(2))
def test_parses_every_json_object_line(spark, seed):
    fuzzer = JsonFuzzer(seed)
    texts = [fuzzer.damaged(fuzzer.element()) for _ in range(1500)]
    records = [record for record in map(read, texts) if record is not None]

    lines_df = make_raw_lines_df(spark, *map(line, texts))
    assert count_parsed_fields(parse_lines(lines_df)) == Counter(
        map(expected_fields, records)
    )
    assert find_malformed_lines(lines_df).count() == len(texts) - len(records)
    field_counts = dict(
        values(infer_daily_schemas(lines_df), "field_name", "n_present")
    )
    assert field_counts == Counter(key for record in records for key in record)


def test_double_overflow_becomes_infinity_quoted_or_unquoted(spark):
    texts = [
        '{"id": 1, "stock": 1, "price": 1e400}',
        '{"id": 2, "stock": 1, "price": "1e400"}',
        '{"id": 3, "stock": 1, "price": 1, "dimensions": {"width": -1e400}}',
    ]
    cleaned_df = clean_records(parse_lines(make_raw_lines_df(spark, *map(line, texts))))
    assert values(cleaned_df, "id", "price", "width") == [
        (1, inf, None),
        (2, inf, None),
        (3, 1, -inf),
    ]


def test_restore_and_compaction_preserve_leading_bom(spark, stores):
    texts = sorted(
        [*(f'\ufeff{{"id": {n}}}' for n in range(8)), "\ufeff", "\ufeff\ufeff", "{}"]
    )
    raw_lines = [line(text, file_path=f"file-{n % 4}") for n, text in enumerate(texts)]
    restore_raw_files(
        make_raw_lines_df(spark, *raw_lines, line("\ufeff{}", dt=DAY_2)), stores.raw
    )
    for max_lines in (3, 100):
        compact_days(spark, stores.raw, max_lines=max_lines)
        assert values(scan_raw_lines(spark, stores.raw, [DAY_1]), "line_text") == texts
        assert scan_raw_jsonl(spark, stores.raw).count() == 1


def test_reads_raw_zone_with_inferred_schema(spark, stores):
    texts = [
        '{"id": 1, "colour": "red"}',
        '{"id": 2, "price": 1.5}',
        '{"id": 3} x',
        "{cut",
    ]
    restore_raw_files(
        make_raw_lines_df(spark, *map(line, texts), line('{"other": 1}', dt=DAY_2)),
        stores.raw,
    )
    result_df = scan_raw_jsonl(spark, stores.raw, [DAY_1], schema=None)
    assert values(result_df, *result_df.columns) == [
        (None, 2, 1.5, DAY_1),
        ("red", 1, None, DAY_1),
    ]
    assert scan_raw_jsonl(spark, stores.raw, [], schema=None).collect() == []
