"""Tests for fetching, landing, quarantine and compaction. Malformed bodies are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from shelfline.plans.ingest import raw_files
from shelfline.plans.ingest.deliveries import audit_deliveries
from shelfline.plans.ingest.extract import ExtractionError, extract_day
from shelfline.plans.ingest.live import CatalogApi, fetch_catalog, fetch_day
from shelfline.plans.ingest.malformed import QUARANTINED_LINE, quarantine_lines
from shelfline.plans.ingest.pages import unnest_pages
from shelfline.plans.ingest.raw_files import compact_days, restore_raw_files
from shelfline.sources.partitions import scan_partitions
from shelfline.sources.raw_zone import scan_raw_jsonl, write_raw_lines
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    list_data_files,
    item,
    line,
    make_raw_lines_df,
    local_path,
    page,
    pages,
    read_stored_lines,
    values,
)


def make_file_backed_api(
    folder, page_sizes: list[int], reported_total: int | None = None, **api_options
) -> CatalogApi:
    """Build a file-backed fake API with the given page sizes and an optional reported total."""
    for page_index, size in enumerate(page_sizes):
        body = {
            "products": [item(100 * page_index + n) for n in range(size)],
            "total": reported_total,
        }
        (folder / f"{100 * page_index}.json").write_text(json.dumps(body))
    return CatalogApi(folder.as_uri() + "/{skip}.json", **api_options)


def test_configured_total_limits_requests(spark, tmp_path):
    pages_df = fetch_catalog(
        spark, make_file_backed_api(tmp_path, [100, 100, 50], total=200)
    )
    assert values(pages_df, "page_skip", "page_size") == [(0, 100), (100, 100)]


@pytest.mark.parametrize("concurrency", [5, 8])
def test_pagination_continues_past_empty_pages_to_reported_total(
    spark, tmp_path, concurrency
):
    api = make_file_backed_api(
        tmp_path, [100] * 4 + [0] * 9 + [100, 7], 1407, concurrency=concurrency
    )
    assert sum(values(fetch_catalog(spark, api), "page_size")) == 507


def test_fetch_raises_when_total_is_unknown(spark, tmp_path):
    with pytest.raises(ExtractionError, match="configure a total"):
        fetch_catalog(spark, make_file_backed_api(tmp_path, [100] + [0] * 15))


def test_non_utf8_page_is_logged_with_null_body_and_retried(spark, tmp_path):
    api = make_file_backed_api(tmp_path, [1], total=100)
    (tmp_path / "0.json").write_bytes(b'{"products": [{"title": "caf\xe9"}]}')
    assert (
        values(fetch_day(spark, api, DAY_1), "http_status", "body") == [(200, None)] * 2
    )


def test_missing_page_fails_fetch_and_both_attempts_are_logged(spark, tmp_path):
    api = make_file_backed_api(tmp_path, [100], total=200)
    with pytest.raises(ExtractionError, match="offset 100"):
        fetch_catalog(spark, api)
    requests = values(
        fetch_day(spark, api, DAY_1), "attempt", "page_skip", "http_status"
    )
    assert requests == [(1, 0, 200), (1, 100, None), (2, 0, 200), (2, 100, None)]


def test_unnest_preserves_record_position_and_raw_values(spark):
    body = r"""{"products": [
        7, {"price": 1.250e+02, "title": "2, \"3\", 4"}, null, {"price": 1.50}
    ]}"""
    records_df = unnest_pages(pages(spark, page(body=body), page(body="{}")))
    assert values(records_df, "record_no", "price", "title") == [
        (2, "1.250e+02", '2, "3", 4'),
        (4, "1.50", None),
    ]


@pytest.mark.parametrize("body", [None, " ", "<html>", '{"products": [', "{} {}"])
def test_unnest_raises_on_invalid_body(spark, body):
    with pytest.raises(PySparkException, match="not one valid JSON object"):
        unnest_pages(pages(spark, page(body=body))).collect()


def test_extract_lands_only_successful_attempt_and_is_idempotent(spark, stores):
    pages_df = pages(
        spark,
        page(item(1)),
        page(page_skip=100, http_status=None, body=None),
        page(item(2), item(2), attempt=2),
        page(item(3), dt=DAY_2),
    )
    assert [extract_day(pages_df, stores.raw, DAY_1) for _ in range(2)] == [2, 2]
    landed = values(
        scan_raw_jsonl(spark, stores.raw), "dt", "id", "created_at", "source"
    )
    assert landed == [(DAY_1, "2", DAY_1, "catalog_api")] * 2


def test_failed_rerun_preserves_partition_and_empty_rerun_clears_it(spark, stores):
    extract_day(pages(spark, page(item())), stores.raw, DAY_1)
    with pytest.raises(ExtractionError):
        extract_day(pages(spark, page(http_status=503)), stores.raw, DAY_1)
    assert len(read_stored_lines(stores.raw)) == 1
    assert extract_day(pages(spark, page()), stores.raw, DAY_1) == 0
    assert read_stored_lines(stores.raw) == []


def test_quarantine_counts_every_line_and_is_overwritten_on_rerun(spark, tmp_path):
    root = str(tmp_path)
    initial_df = make_raw_lines_df(
        spark, line(item()), line(""), line(""), line("{}", dt=DAY_2)
    )
    assert quarantine_lines(initial_df, root) == {DAY_1: (1, 2), DAY_2: (1, 0)}
    assert quarantine_lines(make_raw_lines_df(spark, line(item())), root) == {
        DAY_1: (1, 0)
    }
    assert scan_partitions(spark, root, QUARANTINED_LINE).isEmpty()


def test_duplicate_file_detection_requires_same_lines_in_same_order(spark):
    def make_file_lines(name: str, texts: str, lag_days: int) -> list[dict]:
        metadata = {"file_path": name, "landed_at": NOON + timedelta(days=lag_days)}
        return [line(text, line_no=n, **metadata) for n, text in enumerate(texts, 1)]

    lines_df = make_raw_lines_df(
        spark,
        *make_file_lines("z", "aab", 0),
        *make_file_lines("b", "aab", 3),
        *make_file_lines("c", "aba", 1),
    )
    assert values(audit_deliveries(lines_df), "file_path", "lag_days", "copy_of") == [
        ("b", 3, "z"),
        ("c", 1, None),
        ("z", 0, None),
    ]


@pytest.fixture
def scattered_texts(spark, stores):
    texts = [
        "",
        "",
        " \t",
        "{cut",
        "Ünï \x00",
        *(json.dumps(item(n % 9)) for n in range(20)),
    ]
    raw_lines = [line(text, file_path=f"file-{n % 7}") for n, text in enumerate(texts)]
    restore_raw_files(
        make_raw_lines_df(spark, *raw_lines, line("other day", dt=DAY_2)), stores.raw
    )
    return sorted(texts)


def test_compaction_minimizes_file_count_and_preserves_lines(
    spark, stores, scattered_texts, join_strategy
):
    other_day_files = list_data_files(stores.raw, DAY_2)
    assert len(list_data_files(stores.raw, DAY_1)) > 3
    for _ in range(2):
        compact_days(spark, stores.raw, [DAY_1], max_lines=10)
        assert [path.name[-8:] for path in list_data_files(stores.raw, DAY_1)] == [
            ".json.gz"
        ] * 3
        assert read_stored_lines(stores.raw, DAY_1) == scattered_texts
    assert list_data_files(stores.raw, DAY_2) == other_day_files
    assert not list(local_path(stores.raw).rglob("*.parquet"))


def interrupt_compaction(spark, raw_root: str, n_written: int) -> None:
    def fail_after_partial_write(df, root, max_lines):
        write_raw_lines(df.limit(n_written), root, max_lines)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(raw_files, "write_raw_lines", fail_after_partial_write)
        compact_days(spark, raw_root, [DAY_1])


@pytest.mark.parametrize("n_written", [0, 11, 25])
def test_interrupted_compaction_recovers_without_data_loss(
    spark, stores, scattered_texts, n_written
):
    interrupt_compaction(spark, stores.raw, n_written)
    compact_days(spark, stores.raw)
    assert read_stored_lines(stores.raw, DAY_1) == scattered_texts
    assert len(list_data_files(stores.raw, DAY_1)) == 1


def test_interrupted_compaction_does_not_restore_stale_data_after_reextract(
    spark, stores, scattered_texts
):
    interrupt_compaction(spark, stores.raw, n_written=11)
    extract_day(pages(spark, page(item(77))), stores.raw, DAY_1)
    compact_days(spark, stores.raw)
    assert values(scan_raw_jsonl(spark, stores.raw), "id") == ["77"]
