"""Ingest API pages as they arrive, so that a retry only adds the missing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from shelfline import filesystem
from shelfline.operators.columns import add_lineage_columns
from shelfline.operators.days import distinct_days
from shelfline.plans.ingest.pages import is_valid_page, unnest_pages
from shelfline.plans.ingest.raw_files import recover_raw_zone
from shelfline.schemas import (
    API_PAGE,
    BOOLEAN,
    INT,
    LONG,
    RAW_RECORD,
    SOURCE_NAME,
    select_fields,
    struct_of,
)
from shelfline.scratch import materialize, new_scratch_path
from shelfline.sources.batch_log import BatchLog
from shelfline.sources.raw_zone import (
    append_raw_jsonl,
    rewrite_raw_jsonl,
    scan_raw_jsonl,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob, replay, to_epoch_seconds

PAGE_KEY = ["dt", "page_skip"]
LANDED_RECORD = struct_of(*RAW_RECORD, page_skip=LONG, record_no=INT, attempt=INT)
LANDED_PAGE = struct_of(
    *select_fields(API_PAGE, *PAGE_KEY, "attempt"), replaces_page=BOOLEAN
)


class PageIngester(StreamJob):
    """Stores each page in the raw zone exactly once, from its earliest valid attempt.

    A log of page keys tracks what has been ingested, so response bodies are not kept in state.
    New pages are appended. Partitions are rewritten only when a micro-batch is retried or an
    earlier attempt arrives after a later one. An interrupted rewrite does not lose pages.
    """

    def __init__(self, root: str, raw_root: str):
        super().__init__(root)
        self.raw_root = raw_root
        self.landed = BatchLog(f"{root}/landed", LANDED_PAGE)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recover_raw_zone(spark, self.raw_root)
        is_batch_retry = filesystem.has_marker(
            spark, f"{self.root}/begun", str(batch_id)
        )
        filesystem.write_marker(spark, f"{self.root}/begun", str(batch_id))
        new_pages = self._log_new_pages(batch, batch_id)
        rewrite_by_day = dict(
            new_pages.groupBy("dt").agg(bool_or("replaces_page")).collect()
        )

        pages = batch.join(new_pages, [*PAGE_KEY, "attempt"], "left_semi")
        records = unnest_pages(pages, keep=[*PAGE_KEY, "attempt"])
        records = add_lineage_columns(records, col("dt"), SOURCE_NAME)
        if is_batch_retry or any(rewrite_by_day.values()):
            existing = scan_raw_jsonl(
                spark, self.raw_root, rewrite_by_day, LANDED_RECORD
            )
            records = existing.join(new_pages, PAGE_KEY, "left_anti").unionByName(
                records
            )
            rewrite_raw_jsonl(records, self.raw_root, rewrite_by_day, LANDED_RECORD)
        else:
            append_raw_jsonl(records, self.raw_root, LANDED_RECORD)

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_raw_jsonl(spark, self.raw_root, schema=LANDED_RECORD)

    def _log_new_pages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log and return valid pages not already ingested from the same or an earlier attempt."""
        spark = batch.sparkSession
        min_attempt = F.min("attempt")
        valid_pages = batch.where(is_valid_page())
        candidates = materialize(
            valid_pages.groupBy(PAGE_KEY).agg(min_attempt.alias("attempt"))
        )
        days = distinct_days(candidates)
        ingested = self.landed.read(spark, days).where(col("batch_id") < batch_id)
        new_pages = (
            candidates.join(
                ingested.groupBy(PAGE_KEY).agg(min_attempt.alias("landed")),
                PAGE_KEY,
                "left",
            )
            .where("landed IS NULL OR attempt < landed")
            .withColumn("replaces_page", col("landed").isNotNull())
        )
        self.landed.write(new_pages, batch_id)
        return self.landed.read(spark, days).where(col("batch_id") == batch_id)


def stream_land_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``api_pages`` into a raw zone and return the records with their page and position."""
    job = PageIngester(new_scratch_path(spark), Stores.scratch(spark).raw)
    records = replay(
        read_table(spark, sf_dir, "api_pages"), to_epoch_seconds("fetched_at"), job
    )
    return records.select(
        *PAGE_KEY, "record_no", "attempt", "id", "title", "price", "stock"
    )
