"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from shelfline.schemas import DIMENSIONS, MEASURES, QUALITY_RULE
from shelfline.sources.tables import TABLES
from tests.builders import make_arrow_table, item, line, page, product, record

HUGE_ID = 2**53 + 1
TITLES = [
    None,
    "",
    " \t",
    'Lamp "tall"\nred',
    "lamp  TALL red",
    "red tall lamp oak",
    "red tall lamp oak new",
    "Ünï 軽量 🌿",
    "￿",
    "🌿",
    " ".join(f"w{n}" for n in range(60)),
    " ".join(f"w{n}" for n in range(5, 66)),
]
VALID_CATEGORIES = ["tools", "tools", "Tools", "misc", "a b", "tools\n"]
CATEGORIES = [*VALID_CATEGORIES, "", "a&b", "café", "tools\r", "tools\n\n", " / "]
BRANDS = ["Unknown", "Lumo", "Lumo", "LUMO.", " lu mo", "", "--", "Maître", "MAÎTRE"]
TAGS = [
    None,
    [],
    [None],
    [""],
    ["a", None, "B "],
    ["b", "A", "a"],
    ["a", "b", "c"],
    ["a|b"],
]
TERMS = [
    None,
    "",
    "No Cover",
    "12345 days",
    "2-4 WEEKS",
    "9-3 days, 1 year",
    "18-month",
    "1  day",
]
RAW_IDS = [
    "1",
    " 1 ",
    "+2",
    "002",
    "2.9",
    "3",
    "-0.5",
    "0",
    str(HUGE_ID),
    str(HUGE_ID - 1),
]
BAD_RAW_IDS = [None, "", "SKU-1", "1e2", str(2**63)]
RAW_PRICES = [
    None,
    "",
    "5",
    "5.0",
    " 9.5 ",
    "1.250e+02",
    "0",
    "-1",
    "12,50",
    "1000000",
    "1d",
]
BAD_RAW_PRICES = ["NaN", "Infinity", "-Infinity", "1000000.01"]
RAW_STOCKS = [None, "0", "3", "3", "12.7", "12.0", "-0.5", "-2", "1e2", "plenty"]
RAW_DATES = [
    None,
    "",
    "2025-01-01",
    " 2024-02-29 ",
    "2025-02-29",
    "2025-1-1",
    "1500-01-01",
]
BAD_JSON = [
    "",
    " \t",
    "null",
    "[]",
    '[{"id": 1}]',
    "7",
    '{"id": 1',
    "<p>",
    '{"id": 1} x',
    "{}{}",
]

RULES = [
    (1, "gate", "not_null", "ID", None, None, None),
    (2, "gate", "unique", "id", None, None, None),
    (3, "gate", "row_count", "nonsense", 1.0, 30.0, None),
    (4, "gate", "between", "price", 0.0, 1e6, None),
    (5, "text", "regex", "category", None, None, "^[a-z]+$"),
    (6, "text", "unique", "title", None, None, None),
    (7, "text", "unique", "tags", None, None, None),
    (8, "open", "between", "rating", None, None, None),
    (9, "open", "not_null", "id", None, None, None),
    (10, "open", "regex", "dt", None, None, "-0[12]-"),
    (11, "broken", "NOT_NULL", "id", None, None, None),
    (12, "broken", "between", "title", 0.0, 1.0, None),
    (13, "broken", "regex", "price", None, None, "1"),
    (14, "broken", "regex", "title", None, None, None),
    (15, "broken", "unique", None, None, None, None),
    (16, "broken", "not_null", "colour", None, None, None),
]


def _day(offset: int) -> str:
    return (date(2025, 1, 1) + timedelta(days=offset)).isoformat()


def _raw_fields(pick, is_dirty: bool) -> dict:
    return {
        "id": pick(RAW_IDS + BAD_RAW_IDS * is_dirty),
        "title": pick(TITLES),
        "category": pick([None, *(CATEGORIES if is_dirty else VALID_CATEGORIES)]),
        "brand": pick([None, *BRANDS]),
        "price": pick(RAW_PRICES + BAD_RAW_PRICES * is_dirty),
        "rating": pick(RAW_PRICES + BAD_RAW_PRICES),
        "stock": pick(RAW_STOCKS),
        "tags": pick(TAGS),
        "dimensions": pick([None, {name: pick(RAW_PRICES) for name in DIMENSIONS}]),
    }


def _api_item(pick, is_dirty: bool) -> dict:
    payload = item(**_raw_fields(pick, is_dirty)) | {"created_at": pick(RAW_DATES)}
    wrong_types = [
        {"tags": '["x"]'},
        {"dimensions": [1]},
        {"tags": {"a": 1}},
        {"dimensions": ""},
    ]
    extras = [
        {"Price": 1},
        {"extra": 2**63},
        {"extra": 1},
        {"flag": True},
        {"more": {"id": 9}},
    ]
    payload |= pick(
        [{}, {"id": HUGE_ID, "price": 7.25, "stock": 3.5}, *wrong_types, *extras]
    )
    del payload[pick(["title", "brand", "dimensions", "tags", "weight"])]
    return payload


def _clean_row(pick, day: int, is_dirty: bool, id: int | None) -> dict:
    price = pick(
        [0.0, 0.5, 5.0, 5.0, 10.0, 12.0, 700.0, 1e6] + [nan, inf, 2e6] * is_dirty
    )
    return product(
        id,
        title=pick(TITLES),
        category=pick(CATEGORIES if is_dirty else VALID_CATEGORIES),
        brand=pick(BRANDS),
        price=price,
        rating=pick([None, nan, -1.0, 0.0, 4.5, 4.5, 5.0, 47.0]),
        stock=pick([0, 0, 3, 9]),
        tags=pick(TAGS),
        warrantyinformation=pick(TERMS),
        shippinginformation=pick(TERMS),
        created_at=pick([None, date(1500, 1, 1), date(2025, 1, 1)]),
        dt=_day(day),
        is_price_reasonable=price <= 1e6,
        **{
            name: pick([None, nan, inf, 0.0, -1.0, *[1.0, 2.0, 3.0] * 7])
            for name in MEASURES
        },
    )


def _rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_timestamp(day: int) -> datetime:
        return datetime(2025, 1, 1, pick([0, 0, 23]), 59) + timedelta(
            day + pick([-1, 0, 0, 1, 9])
        )

    def make_clean_rows(day: int, is_dirty: bool, n_duplicates: int) -> list[dict]:
        ids = rng.sample([*range(-1, 40), HUGE_ID, HUGE_ID - 1], pick([8, 30, 35]))
        ids += [pick(ids) for _ in range(n_duplicates)] + [None, None] * is_dirty
        rows = [_clean_row(pick, day, is_dirty, id) for id in ids]
        ties = [row | {"tags": pick(TAGS)} for row in rows[:n_duplicates]]
        return rows + rows[-n_duplicates:] * bool(n_duplicates) + ties

    def make_page(day: int, attempt: int, skip: int) -> dict:
        items = [_api_item(pick, day % 2) for _ in range(6)]
        items.insert(2, pick([None, 5, '{"id": 1}', [item()], {}]))
        fetched_at = make_timestamp(day)
        return page(
            *items, dt=_day(day), attempt=attempt, page_skip=skip, fetched_at=fetched_at
        )

    api_pages = [make_page(day, 1, skip) for day in range(44, 52) for skip in (0, 100)]
    api_pages += [make_page(day, 2, skip) for day in range(46, 50) for skip in (0, 100)]
    api_pages += [
        make_page(47, 1, 200 + n) | {"body": body} for n, body in enumerate(BAD_JSON)
    ]
    api_pages += [
        make_page(48, 1, 200) | {"http_status": None, "body": None},
        make_page(49, 1, 200) | {"http_status": 503},
        make_page(49, 2, 200) | {"body": None},
        make_page(52, 1, 0) | {"body": "{}"},
        make_page(52, 1, 100) | {"body": '{"products": {"id": 1}}'},
        make_page(52, 1, 200) | {"body": ' {"products": []}\n'},
    ]
    raw_lines = [
        line(
            text,
            dt=_day(day),
            file_path=f"{day}-{pick('ab')}",
            landed_at=make_timestamp(day),
        )
        for day, n_records in ((40, 0), (41, 25), (42, 25), (44, 25), (45, 25))
        for text in BAD_JSON
        + [json.dumps(_api_item(pick, day % 2)) for _ in range(n_records)]
    ]
    raw_products = [
        record(**_raw_fields(pick, day % 2))
        | {
            "created_at": pick(RAW_DATES),
            "dt": _day(day),
            "landed_at": make_timestamp(day),
        }
        for day in (0, 1, 2, 33)
        for _ in range(50)
    ]
    raw_products += raw_products[::7] + [record(price="-1", dt=_day(5))]
    loaded_days = 0, 1, 2, 4, 5, 6, 7, 8, 20, 31, 36, 37
    warehouse = [
        row
        for day in loaded_days
        for row in make_clean_rows(day, False, n_duplicates=day % 3)
    ]
    staged = [
        row for day in (31, 38) for row in make_clean_rows(day, False, n_duplicates=0)
    ]
    staged += [
        row
        for day in (39, 40, 43)
        for row in make_clean_rows(day, True, n_duplicates=4)
    ]
    staged += [row for row in warehouse if row["dt"] >= _day(36)][3:] + warehouse[-9:-6]
    return {
        "api_pages": api_pages,
        "raw_lines": raw_lines,
        "raw_products": raw_products,
        "staged_products": staged,
        "warehouse_products": warehouse,
        "quality_rules": [
            dict(zip(QUALITY_RULE.names, rule, strict=True)) for rule in RULES
        ],
    }


def write_tables(folder: Path, rows: dict[str, list[dict]]) -> str:
    """Write all six tables as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, _rows(seed))
