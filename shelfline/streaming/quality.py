"""Update the daily counts for the five data quality checks incrementally as rows arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from shelfline.operators import checks
from shelfline.plans.quality.gate import (
    CATEGORY_IS_VALID,
    ID_IS_PRESENT,
    MAX_ROWS_PER_DAY,
    PRICE_IS_IN_RANGE,
)
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.ledger import Ledger
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob, replay

_ROW_CHECKS = {
    "null_ids": ID_IS_PRESENT,
    "bad_prices": PRICE_IS_IN_RANGE,
    "bad_categories": CATEGORY_IS_VALID,
}
_VIOLATION_COLUMNS = ("null_ids", "repeated_id_rows", "bad_prices", "bad_categories")

DAILY_COUNTS_SCHEMA = struct_of(
    dt=TEXT, n_rows=LONG, **dict.fromkeys(_VIOLATION_COLUMNS, LONG)
)


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sum_counts_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dt").agg(*_sums("n_rows", *_VIOLATION_COLUMNS))


def _duplicate_row_count(id_count: Column) -> Column:
    return when(id_count > 1, id_count).otherwise(0)


class QualityMonitor(StreamJob):
    """Applies each micro-batch's deltas to the daily counts.

    Spark's state store keeps a running count per day and id. Each batch receives the counts for
    only its own ids and uses them to compute the increase in duplicate rows.
    """

    output_mode = "update"

    def __init__(self, root: str, max_rows: int | None = MAX_ROWS_PER_DAY):
        super().__init__(root)
        self.size_check = checks.row_count(1, max_rows)
        self.counts = Ledger(f"{root}/counts", DAILY_COUNTS_SCHEMA, _sum_counts_by_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        violations = (
            check.violation().cast("long").alias(name)
            for name, check in _ROW_CHECKS.items()
        )
        row_metrics = stream.select("dt", "id", lit(1).alias("n_rows"), *violations)
        rows_with_id = stream.where("id IS NOT NULL")
        running_counts = rows_with_id.groupBy("dt", "id").agg(
            count("*").alias("n_so_far")
        )
        return row_metrics.unionByName(running_counts, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        counts_by_id = batch.groupBy("dt", "id").agg(
            *_sums("n_rows", "n_so_far", *_ROW_CHECKS)
        )
        current_count = col("n_so_far")
        prev_count = col("n_so_far") - col("n_rows")
        delta = _duplicate_row_count(current_count) - _duplicate_row_count(prev_count)
        self.counts.append(counts_by_id.withColumn("repeated_id_rows", delta), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        passes = (greatest(*_VIOLATION_COLUMNS) == 0) & self.size_check.admits(
            col("n_rows")
        )
        return self.counts.read(spark).withColumn("day_passes", passes)


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``staged_products`` with days split across batches and return the final report."""
    staged = read_table(spark, sf_dir, "staged_products").select(
        "dt", "id", "category", "price"
    )
    return replay(
        staged, F.hash(*staged.columns), QualityMonitor(new_scratch_path(spark))
    )
