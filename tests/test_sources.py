"""Tests for storage zones, tables and the API source."""

import io
import json
import urllib.error
from dataclasses import replace
from math import nan

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from shelfline.plans.loading.external import create_in_memory_warehouse
from shelfline.schemas import CLEAN_PRODUCT, LONG, RAW_RECORD, struct_of
from shelfline.scratch import materialize, scratch_scope, get_shared_folder
from shelfline.sources.api import scan_paged_api
from shelfline.sources.clean_zone import scan_clean_days, write_clean_days
from shelfline.sources.jdbc import JdbcWarehouse, LoadMismatchError
from shelfline.sources.ledger import Ledger
from shelfline.sources.partitions import (
    repartition_for_write,
    list_days,
    overwrite_partitions,
)
from shelfline.sources.raw_zone import write_raw_jsonl
from shelfline.sources.versioned import VersionedTable
from shelfline.sources.warehouse import CatalogWarehouse, load_table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    local_path,
    product,
    products,
    record,
    make_records_df,
    read_stored_lines,
    values,
)
from tests.comparing import assert_same_rows


def test_raw_jsonl_contains_all_keys_and_unescaped_unicode(spark, stores):
    write_result = write_raw_jsonl(
        make_records_df(spark, record(title="Ünï 軽量", brand=None)), stores.raw
    )
    (text,) = read_stored_lines(stores.raw, DAY_1)
    assert write_result.n_rows == 1
    assert list_data_files(stores.raw)[0].name.endswith(".json.gz")
    assert list(json.loads(text)) == RAW_RECORD.names
    assert '"title":"Ünï 軽量"' in text and '"brand":null' in text
    assert json.loads(text)["dimensions"] == {
        "width": "1.5",
        "height": "2",
        "depth": "3",
    }


def test_overwrite_preserves_other_partitions(spark, stores):
    existing_rows = [product(1, dt=day) for day in (DAY_1, DAY_2, DAY_3)]
    write_clean_days(products(spark, *existing_rows), stores.clean)
    original_files = list_data_files(stores.clean, DAY_3)

    write_clean_days(products(spark, product(2)), stores.clean, [DAY_1, DAY_2])
    assert values(scan_clean_days(spark, stores.clean), "dt", "id") == [
        (DAY_1, 2),
        (DAY_3, 1),
    ]
    assert list_days(spark, stores.clean) == [DAY_1, DAY_2, DAY_3]
    assert list_data_files(stores.clean, DAY_3) == original_files
    assert (
        pq.read_metadata(original_files[0]).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_scan_reads_only_requested_partitions(spark, stores):
    assert scan_clean_days(spark, stores.clean).columns == CLEAN_PRODUCT.names
    write_clean_days(products(spark, product(), product(dt=DAY_2)), stores.clean)
    (input_file,) = scan_clean_days(spark, stores.clean, [DAY_2, DAY_3]).inputFiles()
    assert f"dt={DAY_2}" in input_file


@pytest.mark.parametrize(("n_files", "most"), [(None, 1), (1, 1), (3, 3)])
def test_repartition_for_write_limits_file_count(spark, stores, n_files, most):
    df = products(spark, *map(product, range(40))).repartition(8)
    assert (
        overwrite_partitions(repartition_for_write(df, n_files), stores.clean).n_rows
        == 40
    )
    assert 1 <= len(list_data_files(stores.clean)) <= most


def test_large_partition_is_written_by_multiple_tasks(spark, stores, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 50_000, 1, 8).withColumn("dt", lit(DAY_1))
    overwrite_partitions(repartition_for_write(df), stores.clean)
    assert len(list_data_files(stores.clean)) > 1


def test_materialize_writes_to_shared_folder(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert local_path(file).is_relative_to(local_path(get_shared_folder(spark)))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(local_path(file).exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    counter = VersionedTable(str(tmp_path), struct_of(id=LONG))
    counter.publish(spark.range(1))
    for _ in range(4):
        counter.publish(counter.read(spark).withColumn("id", col("id") + 1))
    with pytest.raises(PySparkException):
        counter.publish(
            spark.range(1).withColumn("id", raise_error("lost").cast("long"))
        )
    assert (counter.version(spark), values(counter.read(spark), "id")) == (4, [4])


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    for n_versions in (1, 5):
        writer = VersionedTable(str(tmp_path), struct_of(id=LONG))
        for _ in range(n_versions):
            writer.publish(spark.range(1))
    assert sorted(int(path.name.split("-")[1]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
    ]


def test_ledger_counts_each_batch_once_across_compactions_replays_and_failures(
    spark, tmp_path
):
    def open_ledger() -> Ledger:
        return Ledger(
            str(tmp_path), struct_of(id=LONG), lambda df: df.selectExpr("sum(id) id")
        )

    ledger = open_ledger()
    for batch_id in range(11):
        ledger.append(
            spark.range(1).select(lit(10**batch_id).cast("long").alias("id")), batch_id
        )
        if batch_id % 3 == 0:
            open_ledger().append(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    with pytest.raises(PySparkException):
        ledger.append(
            spark.range(1).withColumn("id", raise_error("lost").cast("long")), 11
        )
    total_df = open_ledger().read(spark)
    assert values(total_df, "id") == [11_111_111_111] and len(total_df.inputFiles()) < 4


@pytest.fixture(params=["catalog", "jdbc"])
def warehouse(request, spark, stores):
    return (
        stores.warehouse
        if request.param == "catalog"
        else create_in_memory_warehouse(spark)
    )


def test_append_duplicates_rows_and_replace_days_is_idempotent(spark, warehouse):
    df = products(spark, *(product(dt=day) for day in (DAY_1, DAY_2, DAY_3)))
    assert [load_table(df, warehouse) for _ in range(2)] == [3, 3]
    for _ in range(2):
        load_table(
            products(spark, product(2)), warehouse, "replace_days", [DAY_1, DAY_3]
        )
    assert values(warehouse.read(spark), "dt", "id") == [
        (DAY_1, 2),
        (DAY_2, 1),
        (DAY_2, 1),
    ]


def test_load_matches_columns_by_name_and_preserves_values(spark, warehouse):
    null_row = dict.fromkeys(CLEAN_PRODUCT.names) | {"dt": DAY_1}
    df = products(
        spark,
        product(2**53 + 1, title=" Ünï\n", tags=["a", None]),
        product(tags=[]),
        null_row,
    )
    reordered_df = df.select(
        [col(name).alias(name.upper()) for name in reversed(df.columns)]
    )
    load_table(reordered_df, warehouse)
    assert_same_rows(warehouse.read(spark).collect(), df.collect())


def test_failed_load_raises_and_inserts_no_rows(spark, warehouse):
    failing_df = (
        products(spark, product())
        .repartition(2)
        .withColumn("title", raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        load_table(
            failing_df.withColumn("title", col("title").cast("string")), warehouse
        )
    assert warehouse.read(spark).isEmpty()


def test_load_is_skipped_without_target(spark):
    assert load_table(products(spark, product()), None) == 0


def test_catalog_table_stores_tags_as_variant_and_preserves_nan(spark, stores):
    load_table(products(spark, product(price=nan)), stores.warehouse)
    stored_df = spark.table(stores.warehouse.name)
    assert len(stored_df.columns) == 18 and dict(stored_df.dtypes)["tags"] == "variant"
    assert stored_df.where("isnan(price)").count() == 1


def test_new_catalog_table_discovers_existing_partitions(spark, stores):
    load_table(products(spark, product()), stores.warehouse)
    new_warehouse = CatalogWarehouse(
        f"{stores.warehouse.name}_again", stores.warehouse.location
    )
    new_warehouse.ensure_table(spark)
    assert new_warehouse.days(spark) == [DAY_1]


def test_unpartitioned_table_allows_append_but_rejects_replace_days(spark, stores):
    df = products(spark, product())
    df.withColumn("tags", col("tags").cast("variant")).write.saveAsTable(
        stores.warehouse.name
    )
    load_table(df, stores.warehouse)
    with pytest.raises(ValueError, match="partitioned by dt"):
        load_table(products(spark, product(dt=DAY_2)), stores.warehouse, "replace_days")
    assert values(stores.warehouse.read(spark), "dt") == [DAY_1, DAY_1]


@pytest.mark.parametrize("missing", ["url", "table", "user", "password"])
def test_from_settings_returns_none_for_incomplete_settings(missing):
    # These are dummy test credentials.
    settings = {"url": "jdbc:x", "table": "t", "user": "u", "password": "made-up"}
    assert "made-up" not in repr(JdbcWarehouse.from_settings(settings))
    assert JdbcWarehouse.from_settings(settings | {missing: ""}) is None
    assert JdbcWarehouse.from_settings(settings | {missing: None}) is None


def test_replace_days_rolls_back_on_database_error(spark):
    warehouse = create_in_memory_warehouse(spark)
    load_table(products(spark, product(1)), warehouse)
    with pytest.raises(Py4JJavaError, match="NO_SUCH_FUNCTION"):
        misconfigured = replace(warehouse, tags_sql="no_such_function(tags)")
        load_table(products(spark, product(2)), misconfigured, "replace_days")
    assert values(warehouse.read(spark), "id") == [1]


def test_jdbc_load_fails_on_unsupported_numeric_value(spark):
    warehouse = create_in_memory_warehouse(spark)
    with pytest.raises(Py4JJavaError, match="outside the range"):
        load_table(products(spark, product(1), product(2, price=nan)), warehouse)
    assert warehouse.days(spark) == []


def test_jdbc_load_aborts_on_duplicates_from_task_retry(spark, monkeypatch):
    warehouse = create_in_memory_warehouse(spark)
    original_write = JdbcWarehouse._write
    monkeypatch.setattr(
        JdbcWarehouse,
        "_write",
        lambda self, df, *args: original_write(self, df.union(df), *args),
    )
    with pytest.raises(LoadMismatchError):
        load_table(products(spark, product()), warehouse)
    assert warehouse.days(spark) == []


def make_fake_api(failing_status: int | None = 200):
    """Return a fake URL opener that echoes the URL and timeout.

    The request at offset 100 responds with ``failing_status``, or times out if it is None.
    """

    def open_url(url: str, timeout: float):
        if url.endswith("skip=100") and failing_status is None:
            raise TimeoutError("timed out")
        if url.endswith("skip=100") and failing_status != 200:
            raise urllib.error.HTTPError(url, failing_status, "refused", None, None)
        response = io.BytesIO(f"{url} {timeout}".encode())
        response.status = 200
        return response

    return open_url


URL_TEMPLATE = "api?limit={limit}&skip={skip}"


def test_makes_one_request_per_page(spark):
    pages_df = scan_paged_api(spark, URL_TEMPLATE, 250, open_url=make_fake_api())
    assert values(pages_df, "body") == [
        f"api?limit=100&skip={skip} 30" for skip in (0, 100, 200)
    ]


@pytest.mark.parametrize("status", [503, None])
def test_failed_request_raises_or_is_recorded(spark, status):
    api = make_fake_api(status)
    with pytest.raises(PySparkException, match="offset 100"):
        scan_paged_api(spark, URL_TEMPLATE, 300, open_url=api).collect()
    pages_df = scan_paged_api(
        spark, URL_TEMPLATE, 300, concurrency=1, on_error="record", open_url=api
    )
    assert values(pages_df, "page_skip", "http_status") == [
        (0, 200),
        (100, status),
        (200, 200),
    ]
