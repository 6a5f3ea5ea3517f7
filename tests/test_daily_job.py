"""Daily job integration tests: cleaning rules, the quality gate, reruns, retries and restarts."""

import json
import logging

import pytest

from shelfline import cli
from shelfline.config import PASSWORD_ENV_VAR, USER_ENV_VAR, Config
from shelfline.operators.checks import QualityError
from shelfline.plans.cleaning.incremental import IncrementalCleanZone
from shelfline.plans.cleaning.products import clean_batch, clean_records
from shelfline.plans.cleaning.transform import transform_day, transform_days
from shelfline.plans.ingest.extract import extract_days
from shelfline.plans.loading import daily
from shelfline.plans.loading.daily import backfill_days, resume_days, run_day, run_days
from shelfline.plans.quality.gate import build_load_checks, validate_day
from shelfline.sources.clean_zone import scan_clean_days, write_clean_days
from shelfline.sources.raw_zone import write_raw_jsonl
from shelfline.sources.stores import Stores
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    list_data_files,
    item,
    page,
    pages,
    product,
    products,
    record,
    make_records_df,
    values,
)
from tests.comparing import assert_same_rows


def test_cleaning_rules(spark):
    raw_df = make_records_df(
        spark,
        record(" 1 ", stock="12.7", brand=None, category=None),
        record("2", price="5"),
        record("002", price="9"),
        record("3", price="5"),
        record("3", price="9", stock="-1"),
        record("4", price="1000000.01", category=""),
        record("5", price="on request"),
        record(None, price="0", stock="0"),
        record("SKU", price="0"),
    )
    columns = "id", "category", "brand", "price", "stock", "is_price_reasonable"
    assert values(clean_records(raw_df), *columns) == [
        (None, "lights", "Lumo", 0.0, 7, True),
        (1, "misc", "Unknown", 19.5, 12, True),
        (2, "lights", "Lumo", 9.0, 7, True),
        (4, "", "Lumo", 1000000.01, 7, False),
    ]


def test_clean_batch_handles_inferred_schema(spark, tmp_path):
    payload = item(stock=7.9, dimensions=None, created_at=DAY_1, minOrder=2)
    (tmp_path / "batch.json").write_text(json.dumps(payload))
    cleaned_df = clean_batch(spark.read.json(str(tmp_path)), DAY_2)
    null_fields = dict.fromkeys(["width", "height", "depth", "source"])
    assert cleaned_df.first().asDict() == product(dt=DAY_2, **null_fields)


def test_invalid_or_missing_day_raises_quality_error_with_report(spark, stores):
    rows = product(category="a\n"), product(None, category="a&b", dt=DAY_2)
    write_clean_days(products(spark, *rows), stores.clean)
    assert len(validate_day(spark, stores.clean, DAY_1)) == 5
    for day, failed_checks in ((DAY_2, ["not_null", "regex"]), (DAY_3, ["row_count"])):
        with pytest.raises(QualityError) as exc_info:
            validate_day(spark, stores.clean, day)
        assert len(exc_info.value.report) == 5
        assert [
            row.check_name for row in exc_info.value.report if not row.success
        ] == failed_checks


def test_transform_raises_on_missing_raw_partition_and_preserves_clean_data(
    spark, stores
):
    write_clean_days(products(spark, product()), stores.clean)
    with pytest.raises(FileNotFoundError):
        transform_day(spark, stores, DAY_1)
    assert scan_clean_days(spark, stores.clean).count() == 1


def test_small_partition_is_written_as_one_file_despite_skew(spark, stores, setting):
    large_day_pages = [
        page(*map(item, range(n, n + 100)), dt=DAY_2) for n in range(0, 20_000, 100)
    ]
    extract_days(
        pages(spark, page(*map(item, range(20))), *large_day_pages), stores.raw
    )
    setting("spark.sql.shuffle.partitions", "13")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    assert transform_days(spark, stores, [DAY_1, DAY_2]) == 20_020
    assert (
        len(list_data_files(stores.clean, DAY_1))
        == 1
        < len(list_data_files(stores.clean, DAY_2))
    )


@pytest.mark.parametrize("first_job", ["transform", "backfill"])
def test_late_records_are_deduplicated_against_previously_rejected_rows(
    spark, stores, first_job
):
    rows = [("1", "9", "-1"), ("1", "5", "7"), ("2", "5", "7"), ("3", "9", "-1")]
    on_time = [record(id, price=price, stock=stock) for id, price, stock in rows]
    if first_job == "backfill":
        backfill_days(make_records_df(spark, *on_time), stores)
    else:
        write_raw_jsonl(make_records_df(spark, *on_time), stores.raw)
        transform_day(spark, stores, DAY_1)
    late = [record("1", price="7"), record("2", price="7"), record("3", price="10")]
    IncrementalCleanZone(stores.clean).merge(make_records_df(spark, *late))
    merged_df = scan_clean_days(spark, stores.clean)
    assert values(merged_df, "id", "price") == [(2, 7.0), (3, 10.0)]
    assert_same_rows(
        merged_df.collect(),
        clean_records(make_records_df(spark, *on_time, *late)).collect(),
    )


@pytest.fixture
def four_days(spark):
    return pages(
        spark,
        page(item(1), item(1), item(2)),
        page(item(1, price=2e6, category="a&b"), dt=DAY_2),
        page(dt=DAY_3, http_status=500),
        page(dt=DAY_4),
    )


def test_run_days_reports_status_per_day_and_is_idempotent(stores, four_days):
    for _ in range(2):
        report_df = run_days(four_days, stores, [DAY_1, DAY_2, DAY_3, DAY_4])
        assert values(report_df, *report_df.columns) == [
            (DAY_1, "loaded", 3, 2, "", 2, 14),
            (DAY_2, "rejected", 1, 1, "between,regex", 0, 0),
            (DAY_3, "extract_failed", 0, 0, "", 0, 0),
            (DAY_4, "rejected", 0, 0, "row_count", 0, 0),
        ]


def test_report_does_not_rescan_zones(stores, four_days):
    input_files = run_day(
        four_days, Stores(stores.raw, stores.clean), DAY_1
    ).inputFiles()
    assert input_files == []


def test_rejected_rerun_leaves_warehouse_unchanged(spark, stores):
    run_day(pages(spark, page(item(1))), stores, DAY_1)
    oversized_df = pages(spark, page(item(2), item(3)))
    assert (
        run_day(oversized_df, stores, DAY_1, build_load_checks(max_rows=1))
        .first()
        .status
        == "rejected"
    )
    assert values(scan_clean_days(spark, stores.clean), "id") == [2, 3]
    assert values(stores.warehouse.read(spark), "id") == [1]


def test_load_is_skipped_without_warehouse(stores, four_days):
    (day,) = run_day(four_days, Stores(stores.raw, stores.clean), DAY_1).collect()
    assert (day.status, day.clean_rows, day.loaded_rows) == ("load_skipped", 2, 0)


def fail_after_running(patch, stage: str, times: int) -> None:
    run_stage = getattr(daily, stage)
    failures = iter(range(times))

    def flaky_stage(*args):
        result = run_stage(*args)
        if next(failures, None) is not None:
            raise ConnectionError(stage)
        return result

    patch.setattr(daily, stage, flaky_stage)


STAGES = ["extract_days", "transform_days", "load_days"]


def test_each_stage_is_retried_once_without_duplicating_rows(
    stores, four_days, monkeypatch
):
    for stage in STAGES:
        fail_after_running(monkeypatch, stage, times=1)
    assert tuple(run_day(four_days, stores, DAY_1).first()) == (
        DAY_1,
        "loaded",
        3,
        2,
        "",
        2,
        14,
    )


@pytest.mark.parametrize(
    ("stage", "next_stage"),
    list(zip(STAGES, ["transform", "validate", "done"], strict=True)),
)
def test_restart_resumes_after_last_completed_stage(
    stores, four_days, monkeypatch, stage, next_stage
):
    def list_all_files():
        roots = stores.raw, stores.clean, stores.warehouse.location
        return {path for root in roots for path in list_data_files(root)}

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_after_running(patch, stage, times=2)
        resume_days(four_days, stores)
    files_after_failure = list_all_files()

    report = sorted(resume_days(four_days, stores).collect())
    assert tuple(report[0]) == (DAY_1, next_stage, "loaded", 2, 14)
    assert [day.status for day in report[1:]] == [
        "rejected",
        "extract_failed",
        "rejected",
    ]
    files_after_resume = list_all_files()
    assert files_after_failure <= files_after_resume
    resume_days(four_days, stores)
    assert list_all_files() == files_after_resume


def test_resume_does_not_refetch_landed_day(spark, stores):
    extract_days(pages(spark, page(item(1))), stores.raw)
    resume_days(pages(spark, page(item(2))), stores)
    assert values(stores.warehouse.read(spark), "id") == [1]


def test_backfill_respects_date_range_and_allows_overlapping_runs(
    spark, stores, caplog
):
    caplog.set_level(logging.INFO, "shelfline")
    archive_df = make_records_df(
        spark, record(), record(None, dt=DAY_2), record(dt=DAY_3), record(dt=DAY_4)
    )
    assert backfill_days(archive_df, stores, DAY_2, DAY_3) == {
        DAY_2: ["not_null"],
        DAY_3: [],
    }
    assert sum("check_name" in message for message in caplog.messages) == 10
    backfill_days(archive_df, stores, first=DAY_3)
    assert values(stores.warehouse.read(spark), "dt") == [DAY_3, DAY_4]


@pytest.fixture
def command(spark, stores, tmp_path, capsys):
    """Return a CLI runner configured with a fake API backed by the file ``0.json``."""
    config = {
        "api": {"url": tmp_path.as_uri() + "/{skip}.json", "total": 100},
        "raw_root": str(tmp_path / "raw"),
        "clean_root": str(tmp_path / "clean"),
        "warehouse": {
            "table": stores.warehouse.name,
            "location": stores.warehouse.location,
        },
    }
    (tmp_path / "config.json").write_text(json.dumps(config))

    def run(*args: str) -> tuple[int, list[dict]]:
        exit_code = cli.main(["--config", str(tmp_path / "config.json"), *args])
        return exit_code, [
            json.loads(text) for text in capsys.readouterr().out.splitlines()
        ]

    return run


def test_cli_runs_stages_individually(spark, stores, command, tmp_path):
    assert command("extract", "--date", DAY_1) == (1, [])
    (tmp_path / "0.json").write_text(page(item(1), item(1), item(2))["body"])
    assert command("extract", "--date", DAY_1) == (0, [{"dt": DAY_1, "landed_rows": 3}])
    assert command("compact", "--date", DAY_1) == (0, [{"dt": DAY_1, "n_lines": 3}])
    assert command("transform", "--date", DAY_1) == (
        0,
        [{"dt": DAY_1, "clean_rows": 2}],
    )
    assert [command("validate", "--date", day)[0] for day in (DAY_1, DAY_2)] == [0, 1]
    for options, n_stored in (([], 2), ([], 2), (["--mode", "append"], 4)):
        assert command("load", "--date", DAY_1, *options) == (
            0,
            [{"dt": DAY_1, "loaded_rows": 2}],
        )
        assert stores.warehouse.read(spark).count() == n_stored
    exit_code, (day,) = command("resume")
    assert (exit_code, day["resumed_at"]) == (0, "done")


def test_cli_runs_reconcile_tabulate_and_star_for_loaded_day(spark, command, tmp_path):
    (tmp_path / "0.json").write_text(page(item(1), item(2))["body"])
    assert command("daily", "--date", DAY_1)[0] == 0
    for second_id, expected in ((2, (0, 0)), ("two", (1, 2))):
        pages_path = str(tmp_path / f"pages-{second_id}")
        pages(spark, page(item(1), item(second_id))).write.parquet(pages_path)
        exit_code, mismatches = command(
            "reconcile", "--date", DAY_1, "--pages", pages_path
        )
        assert (exit_code, len(mismatches)) == expected
    exit_code, (day,) = command("tabulate", "--date", DAY_1)
    assert (exit_code, day["changed_columns"]["price"]) == (0, "double")
    assert command("star", "--date", DAY_1) == (0, [{"dt": DAY_1, "n_facts": 2}])
    for name in ("reconcile", "tabulate", "star"):
        assert command(name, "--date", DAY_2) == (1, [])


def test_cli_exits_nonzero_for_rejected_day(command, tmp_path):
    (tmp_path / "0.json").write_text(page(item(None))["body"])
    exit_code, (day,) = command("daily")
    assert (exit_code, day["status"], day["failed_checks"]) == (
        1,
        "rejected",
        "not_null",
    )


def test_zone_prefixes_are_configurable(tmp_path):
    path = tmp_path / "config.json"
    prefixes = {"raw_prefix": "shop/landed", "raw_table_prefix": "wide"}
    path.write_text(json.dumps({"raw_root": "r", "clean_root": "c", **prefixes}))
    assert Config.load(path).stores == Stores(
        "r/shop/landed", "c/products_clean", raw_table="c/wide", star="c/products_star"
    )


def test_jdbc_credentials_are_read_from_environment(tmp_path):
    path = tmp_path / "config.json"
    warehouse = {"url": "jdbc:x", "table": "products_clean"}
    path.write_text(
        json.dumps({"raw_root": "r", "clean_root": "c", "warehouse": warehouse})
    )
    # Dummy credentials for this test.
    env = {USER_ENV_VAR: "loader", PASSWORD_ENV_VAR: "made-up"}
    assert Config.load(path, env).stores.warehouse.user == "loader"
    assert Config.load(path, {}).stores.warehouse is None
