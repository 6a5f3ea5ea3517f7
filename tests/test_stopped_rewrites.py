"""In-place partition rewrites recover from an interrupted commit without data loss."""

import shutil
from contextlib import contextmanager

import pytest

from shelfline.plans.cleaning.incremental import IncrementalCleanZone
from shelfline.plans.cleaning.labels import repair_categories
from shelfline.plans.loading.consistency import deduplicate_warehouse
from shelfline.sources import clean_zone, raw_zone
from shelfline.sources.clean_zone import scan_clean_days, write_clean_days
from shelfline.sources.partitions import day_folder
from shelfline.sources.warehouse import CatalogWarehouse, load_table
from shelfline.streaming.pages import PageIngester
from tests.builders import (
    DAY_1,
    item,
    local_path,
    page,
    pages,
    product,
    products,
    record,
    make_records_df,
    values,
)


@contextmanager
def stopped_in_mid_commit(owner: object, write: str, root: str):
    """Simulate an interrupted commit: patch ``write`` to delete the DAY_1 partition and raise."""

    def delete_partition_and_fail(*args, **kwargs):
        shutil.rmtree(local_path(day_folder(root, DAY_1)))
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, write, delete_partition_and_fail)
        yield


def test_late_data_merge_recovers_on_retry(spark, stores):
    zone = IncrementalCleanZone(stores.clean)
    late_df = make_records_df(spark, record("2"))
    zone.merge(make_records_df(spark, record("1")))
    with stopped_in_mid_commit(clean_zone, "overwrite_partitions", zone.root):
        zone.merge(late_df)
    zone.merge(late_df)
    assert values(scan_clean_days(spark, zone.root), "id") == [1, 2]


def test_interrupted_merge_state_is_ignored_after_partition_overwrite(spark, stores):
    zone = IncrementalCleanZone(stores.clean)
    zone.merge(make_records_df(spark, record("1"), record("4", price="99", stock="-1")))
    with stopped_in_mid_commit(clean_zone, "overwrite_partitions", zone.root):
        zone.merge(make_records_df(spark, record("2")))
    write_clean_days(products(spark, product(3)), zone.root)
    zone.merge(make_records_df(spark, record("4")))
    assert values(scan_clean_days(spark, zone.root), "id") == [3, 4]


def test_category_repair_recovers_on_retry(spark, stores):
    write_clean_days(
        products(spark, product(1, category="a&b"), product(2)), stores.clean
    )
    with stopped_in_mid_commit(clean_zone, "overwrite_partitions", stores.clean):
        repair_categories(spark, stores.clean)
    repair_categories(spark, stores.clean)
    assert values(scan_clean_days(spark, stores.clean), "category") == ["a b", "lights"]


def test_warehouse_deduplication_recovers_on_retry(spark, stores):
    load_table(products(spark, product(1), product(1), product(2)), stores.warehouse)
    with stopped_in_mid_commit(
        CatalogWarehouse, "replace_days", stores.warehouse.location
    ):
        deduplicate_warehouse(spark, stores.warehouse)
    deduplicate_warehouse(spark, stores.warehouse)
    assert values(stores.warehouse.read(spark), "id") == [1, 2]


def test_replacing_page_with_earlier_attempt_recovers_on_retry(spark, stores, tmp_path):
    job = PageIngester(str(tmp_path), stores.raw)
    earlier_attempt_df = pages(spark, page(item(3)))
    job.absorb(pages(spark, page(item(1), attempt=2), page(item(2), page_skip=100)), 0)
    with stopped_in_mid_commit(raw_zone, "overwrite_partitions", stores.raw):
        job.absorb(earlier_attempt_df, 1)
    PageIngester(str(tmp_path), stores.raw).absorb(earlier_attempt_df, 1)
    assert values(job.read(spark), "page_skip", "id") == [(0, "3"), (100, "2")]
