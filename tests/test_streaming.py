"""Streaming jobs match batch results regardless of arrival order, failures and restarts."""

import uuid
from statistics import median

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.functions.values import to_epoch_day
from shelfline.sources.tables import read_table
from shelfline.sql_specs import load_sql
from shelfline.streaming.catalog import CatalogUpserter
from shelfline.streaming.cleaning import LineCleaner
from shelfline.streaming.job import StreamJob, watch_folder
from shelfline.streaming.landing import LandingMonitor
from shelfline.streaming.pages import PageIngester
from shelfline.streaming.price_jumps import PriceJumpAlerter
from shelfline.streaming.quality import QualityMonitor
from tests.builders import (
    list_data_files,
    item,
    line,
    make_raw_lines_df,
    page,
    pages,
    product,
    products,
    record,
    make_records_df,
    values,
)
from tests.comparing import assert_matches_sql, connect


def write_to_inbox(job: StreamJob, df) -> None:
    df.write.parquet(f"{job.root}/inbox/{uuid.uuid4().hex}")


def run_stream_to_completion(spark, job: StreamJob, schema) -> None:
    job.start(watch_folder(spark, f"{job.root}/inbox", schema)).awaitTermination()


STREAMS = {
    "stream_land_pages": ("api_pages", lambda root: PageIngester(root, f"{root}/raw")),
    "stream_clean_lines": (
        "raw_lines",
        lambda root: LineCleaner(root, f"{root}/clean"),
    ),
    "stream_quality_monitor": ("staged_products", QualityMonitor),
    "stream_upsert_catalog": ("raw_products", CatalogUpserter),
    "stream_price_jumps": ("warehouse_products", PriceJumpAlerter),
    "stream_landing_windows": ("raw_products", LandingMonitor),
}


def is_in_first_batch(name: str, df):
    if name == "stream_land_pages":
        return col("attempt") == 2
    if name == "stream_price_jumps":
        return to_epoch_day("dt") < to_epoch_day(lit("2025-01-07"))
    return F.hash(*df.columns) < 0


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    table_name, make_job = STREAMS[name]
    df = read_table(spark, odd_dir, table_name)
    for batch_filter in (is_in_first_batch(name, df), ~is_in_first_batch(name, df)):
        failing_job, restarted_job = make_job(str(tmp_path)), make_job(str(tmp_path))

        def process_batch_and_fail(
            batch_df, batch_id, process_batch=failing_job.absorb
        ):
            process_batch(batch_df, batch_id)
            raise ConnectionError("stopped before the commit")

        monkeypatch.setattr(failing_job, "absorb", process_batch_and_fail)
        write_to_inbox(failing_job, df.where(batch_filter))
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            run_stream_to_completion(spark, failing_job, df.schema)
        run_stream_to_completion(spark, restarted_job, df.schema)

    with connect(odd_dir) as connection:
        result_df = restarted_job.read(spark).select(
            connection.sql(load_sql(name)).columns
        )
        assert_matches_sql(result_df, connection, load_sql(name))


def test_retry_appends_only_missing_pages(spark, stores, tmp_path):
    job = PageIngester(str(tmp_path), stores.raw)
    initial_df = pages(
        spark, page(item(1)), page(page_skip=100, http_status=503), page(page_skip=200)
    )
    write_to_inbox(job, initial_df)
    run_stream_to_completion(spark, job, initial_df.schema)
    initial_files = set(list_data_files(stores.raw))

    write_to_inbox(
        job,
        pages(spark, *(page(item(2), attempt=2, page_skip=n) for n in (0, 100, 200))),
    )
    run_stream_to_completion(spark, job, initial_df.schema)
    assert values(job.read(spark), "page_skip", "attempt", "id") == [
        (0, 1, "1"),
        (100, 2, "2"),
    ]
    assert initial_files < set(list_data_files(stores.raw))


def test_quality_report_updates_after_each_batch(spark, tmp_path):
    job = QualityMonitor(str(tmp_path))
    df = products(spark, product())
    for expected in ((1, 0, True), (2, 2, False)):
        write_to_inbox(job, df)
        run_stream_to_completion(spark, job, df.schema)
        assert values(job.read(spark), "n_rows", "repeated_id_rows", "day_passes") == [
            expected
        ]


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


# The first two streams receive new products in every batch; the third receives the same ones.
EQUAL_BATCH_BUILDERS = {
    "stream_upsert_catalog": lambda spark, ids: make_records_df(
        spark, *map(record, map(str, ids))
    ),
    "stream_quality_monitor": lambda spark, ids: products(spark, *map(product, ids)),
    "stream_clean_lines": lambda spark, ids: make_raw_lines_df(
        spark, *(line(item(n % 1000)) for n in ids)
    ),
}


@pytest.mark.parametrize("name", EQUAL_BATCH_BUILDERS)
def test_shuffle_bytes_per_batch_do_not_grow_with_history(spark, tmp_path, name):
    job = STREAMS[name][1](str(tmp_path))
    shuffle_bytes = []
    for start in range(0, 7000, 1000):
        batch_df = EQUAL_BATCH_BUILDERS[name](spark, range(start, start + 1000))
        write_to_inbox(job, batch_df.coalesce(1))
        bytes_before = get_shuffle_write_bytes(spark)
        run_stream_to_completion(spark, job, batch_df.schema)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    # Use the median to exclude the occasional batch that also compacts stored entries.
    assert 0 < median(shuffle_bytes[-3:]) < 1.25 * shuffle_bytes[1]
