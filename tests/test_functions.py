"""Tests for parsing raw values and JSON. All corrupted inputs are synthetic test data."""

import json
from datetime import date
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from shelfline.functions.json_text import is_json, is_json_object, quote_numbers
from shelfline.functions.raw_values import decimal_number, iso_date, whole_number
from shelfline.functions.text import brand_key, title_key, word_set
from shelfline.plans.cleaning.service_terms import parse_shipping_days, warranty_months
from shelfline.schemas import TEXT, struct_of
from shelfline.sources.raw_zone import parse_lines
from tests.builders import make_df, line, make_raw_lines_df


def apply_column_function(spark, column_fn, texts) -> list:
    df = make_df(spark, [{"text": text} for text in texts], struct_of(text=TEXT))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert repr(
        dict(zip(cases, apply_column_function(spark, column_fn, cases), strict=True))
    ) == repr(cases)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_integer_parsing(spark, either_ansi_mode):
    valid = {
        "007": 7,
        " +7 ": 7,
        "12.7": 12,
        "-0.5": 0,
        "9007199254740993.9": 2**53 + 1,
    }
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [None, "", "1e2", "12,50", "2 kg", "7\n", "\t7", "٧", "NaN", str(2**63)]
    assert_maps(spark, whole_number, valid | limits | dict.fromkeys(invalid))


def test_decimal_parsing(spark, either_ansi_mode):
    valid = {
        "1.250e+02": 125.0,
        " -3 ": -3.0,
        "NaN": nan,
        "Infinity": inf,
        "-Infinity": -inf,
    }
    invalid = [None, "", "12,50", "1d", "1f", "inf", "nan", "0x1p3", "1e", "1\n"]
    assert_maps(spark, decimal_number, valid | dict.fromkeys(invalid))


def test_date_parsing(spark, either_ansi_mode):
    invalid = [None, "2025-02-29", "2025-13-01", "2025-1-1", "2025", "2025-01-01T00:00"]
    assert_maps(
        spark, iso_date, {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_text_key_normalization(spark):
    assert_maps(spark, title_key, {" A\t\r\nB\xa0C ": "a b\xa0c", " \n": ""})
    assert_maps(spark, brand_key, {"MAÎTRE & Kin 2.": "maîtrekin2", "--": ""})
    assert_maps(spark, word_set, {"Red-red 2x café K": ["red", "2x", "caf"]})


def test_service_term_parsing(spark):
    months = {
        "Frame 10 years, fittings 12 months": 120,
        "18-MONTH": 18,
        " No Cover ": 0,
    }
    assert_maps(spark, warranty_months, months | {"12345 years": None, "1  year": None})
    days = {
        "in 2-4 days": [2, 4],
        "3-1 Weeks": [21, 7],
        "1 day": [1, 1],
        "5 días": [None, None],
    }
    assert_maps(spark, lambda text: array(*parse_shipping_days(text)), days)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_json_reference(text: str) -> list:
    """Return ``[parsed_value]`` with numbers as their original text, or ``[]`` for invalid JSON."""
    try:
        return [
            json.loads(
                text,
                parse_int=str,
                parse_float=str,
                parse_constant=_reject_json_constant,
            )
        ]
    except ValueError:
        return []


_JSON_STRINGS = st.text('a1.,:"\\{}[] é', max_size=5)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | _JSON_STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_JSON_STRINGS, inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(_JSON_STRINGS, _JSON_VALUES, min_size=1, max_size=3))
def test_json_validation_matches_stdlib_on_mutated_input(spark, value):
    original = json.dumps(value, ensure_ascii=False)
    offsets = range(len(original) + 1)
    texts = [original[:n] for n in offsets] + [original[n:] for n in offsets]
    texts += [original[:n] + original[n + 1 :] for n in offsets]
    texts += [
        original[:n] + char + original[n:] for n in offsets for char in "\"',}]0-\t\\"
    ]

    def inspect_json(text):
        return struct(is_json(text), is_json_object(text), quote_numbers(text))

    n_objects = 0
    for text, (is_valid, is_object, quoted) in zip(
        texts, apply_column_function(spark, inspect_json, texts), strict=True
    ):
        expected = parse_json_reference(text)
        assert is_valid == bool(expected), text
        assert is_object == (bool(expected) and isinstance(expected[0], dict)), text
        assert parse_json_reference(quoted) == expected, text
        n_objects += is_object
    assert parse_lines(make_raw_lines_df(spark, *map(line, texts))).count() == n_objects


def test_lines_with_malformed_json_in_schema_fields_are_dropped(spark):
    original = '{"id": 1, "title": "a", "tags": ["b", null], "dimensions": {"width": 2.5}, "stock": 3}'
    texts = [
        original[:n] + char + original[n + 1 :]
        for n in range(len(original))
        for char in ',"}]\t'
    ]
    n_objects = sum(bool(parse_json_reference(text)) for text in texts)
    assert parse_lines(make_raw_lines_df(spark, *map(line, texts))).count() == n_objects


def parse_single_line(spark, text: str):
    return parse_lines(make_raw_lines_df(spark, line(text))).first()


def test_unquoted_numbers_keep_original_text_in_format_sensitive_fields(spark):
    row = parse_single_line(
        spark, '{"id": 9007199254740993.0, "stock": 1e2, "title": 1.50}'
    )
    assert (row.id, row.stock, row.title) == ("9007199254740993.0", "1e2", "1.50")
    assert parse_single_line(spark, '{"tags": [2.10, "x"]}').tags == ["2.10", "x"]


def test_schema_mismatch_nulls_only_affected_fields(spark):
    row = parse_single_line(
        spark, '{"tags": "[\\"a\\"]", "dimensions": [1], "ID": 2, "stock": 3}'
    )
    assert (row.tags, row.dimensions, row.id, row.stock) == (None, None, None, "3")


def test_duplicate_json_keys_use_last_value(spark):
    assert parse_single_line(spark, '{"id": 1, "id": 2}').id == "2"
    assert parse_single_line(spark, '{"id": 1, "tags": 5, "id": 2}').id == "2"
