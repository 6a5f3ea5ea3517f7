"""The transform stage: clean daily raw zone partitions and write them to the clean zone."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfline.dates import resolve_batch_date
from shelfline.frames import small_frame
from shelfline.operators.days import rows_per_day
from shelfline.plans.cleaning.products import deduplicate_records, cast_records
from shelfline.plans.ingest.raw_files import restore_raw_files, recover_raw_zone
from shelfline.plans.results import flatten_products, with_day_totals
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.sources.clean_zone import (
    scan_clean_days,
    write_clean_days,
    write_winners,
)
from shelfline.sources.partitions import require_days
from shelfline.sources.raw_zone import scan_raw_jsonl
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)


def transform_days(spark: SparkSession, stores: Stores, days: Sequence[str]) -> int:
    """Overwrite the clean partitions for ``days`` in one job and return the clean row count.

    A raw partition that yields no rows leaves its clean partition empty. A missing raw partition
    raises an error.
    """
    recover_raw_zone(spark, stores.raw)
    require_days(spark, stores.raw, days)
    deduplicated = deduplicate_records(
        cast_records(scan_raw_jsonl(spark, stores.raw, days))
    )
    write_result = write_winners(deduplicated, stores.clean, days)
    log.info(
        "Wrote %d clean rows of %d days to %s",
        write_result.n_rows,
        len(days),
        stores.clean,
    )
    return write_result.n_rows


def transform_day(
    spark: SparkSession, stores: Stores, batch_date: str | None = None
) -> int:
    """Clean one date, by default today in UTC, and return the number of clean rows."""
    return transform_days(spark, stores, [resolve_batch_date(batch_date)])


def transform_raw_to_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transform the files restored from ``raw_lines`` and return the clean zone's rows."""
    stores = Stores.scratch(spark)
    landed_days = restore_raw_files(read_table(spark, sf_dir, "raw_lines"), stores.raw)
    transform_days(spark, stores, landed_days)
    return flatten_products(scan_clean_days(spark, stores.clean))


def rerun_transform_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transform ``raw_lines`` into a zone seeded with ``staged_products``; report daily changes."""
    stores = Stores.scratch(spark)
    write_clean_days(read_table(spark, sf_dir, "staged_products"), stores.clean)
    counts_before = rows_per_day(scan_clean_days(spark, stores.clean))
    landed_days = restore_raw_files(read_table(spark, sf_dir, "raw_lines"), stores.raw)
    transform_days(spark, stores, landed_days)

    outcomes = dict.fromkeys(counts_before, "kept")
    outcomes |= {
        day: "replaced" if day in counts_before else "added" for day in landed_days
    }
    summary = small_frame(
        spark,
        [
            (day, outcome, counts_before.get(day, 0))
            for day, outcome in outcomes.items()
        ],
        struct_of(dt=TEXT, outcome=TEXT, rows_before=LONG),
    )
    clean_rows = scan_clean_days(spark, stores.clean)
    return with_day_totals(
        summary, clean_rows, rows_after=count("*"), stock_after=F.sum("stock")
    )
