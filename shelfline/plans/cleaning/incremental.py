"""Merge new records into existing clean partitions without rereading their raw files."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date, when

from shelfline.operators.days import distinct_days
from shelfline.plans.cleaning.products import (
    AMOUNTS,
    TYPED_RECORD,
    deduplicate_records,
    cast_records,
)
from shelfline.plans.snapshots import SNAPSHOT_KEY
from shelfline.scratch import materialize
from shelfline.sources.clean_zone import (
    VALID_FLAG,
    rewrite_deduplicated_rows,
    scan_clean_days,
    scan_deduplicated_rows,
    write_winners,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table


@dataclass(frozen=True)
class IncrementalCleanZone:
    """An incrementally updated clean zone that matches a full refresh for any arrival order.

    Existing partitions may come from the daily job, a backfill or earlier merges. Merges are
    idempotent and lose no rows if interrupted.
    """

    root: str

    def merge(self, records: DataFrame) -> list[str]:
        """Merge raw records, rewriting only the affected partitions, and return their dates."""
        days = distinct_days(records)
        self.merge_days(records, days)
        return days

    def merge_days(self, records: DataFrame, days: Collection[str]) -> None:
        """Merge raw records that are known to belong to ``days``, reading them only once."""
        existing = scan_deduplicated_rows(records.sparkSession, self.root, days).select(
            TYPED_RECORD.names
        )
        rewrite_deduplicated_rows(
            deduplicate_records(cast_records(records).unionByName(existing)),
            self.root,
            days,
        )


def diff_amounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return additions, removals and price or stock changes by day and id, including null keys."""
    amounts = struct(*AMOUNTS)
    old = old.select(struct(*SNAPSHOT_KEY).alias("key"), amounts.alias("old"))
    new = new.select(struct(*SNAPSHOT_KEY).alias("key"), amounts.alias("new"))
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, "key", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "key.dt",
            "key.id",
            change_kind.alias("change_kind"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in AMOUNTS
            ),
        )
    )


def merge_and_report(zone: IncrementalCleanZone, records: DataFrame) -> DataFrame:
    """Merge raw records into ``zone`` and return the resulting changes."""
    spark = records.sparkSession
    days = distinct_days(records)
    existing = scan_deduplicated_rows(spark, zone.root, days).where(VALID_FLAG)
    before_merge = materialize(existing.select(*SNAPSHOT_KEY, *AMOUNTS))
    zone.merge_days(records, days)
    return diff_amounts(before_merge, scan_clean_days(spark, zone.root, days))


def merge_late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean on-time ``raw_products`` records, merge late-arriving ones, and return the changes."""
    records = read_table(spark, sf_dir, "raw_products")
    is_late = to_date("landed_at") > to_date("dt")
    zone = IncrementalCleanZone(Stores.scratch(spark).clean)
    on_time = records.where(~is_late)
    write_winners(
        deduplicate_records(cast_records(on_time)), zone.root, distinct_days(on_time)
    )
    return merge_and_report(zone, records.where(is_late))
