"""Track hourly ingestion metrics for the raw feed: record count, late records and lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, hour, lit, to_date, when

from shelfline.schemas import DATE, INT, LONG, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.ledger import Ledger
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob, replay, to_epoch_seconds

LANDING_HOUR = struct_of(
    landing_date=DATE,
    landing_hour=INT,
    n_records=LONG,
    n_late=LONG,
    max_lag_days=INT,
    oldest_dt=TEXT,
    newest_dt=TEXT,
)


def _aggregate_hourly_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy("landing_date", "landing_hour").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_late").alias("n_late"),
        F.max("max_lag_days").alias("max_lag_days"),
        F.min(to_date("oldest_dt")).cast("string").alias("oldest_dt"),
        F.max(to_date("newest_dt")).cast("string").alias("newest_dt"),
    )


class LandingMonitor(StreamJob):
    """Accumulates totals per UTC hour in a stored table, so late records are never dropped."""

    def __init__(self, root: str):
        super().__init__(root)
        self.hours = Ledger(f"{root}/hours", LANDING_HOUR, _aggregate_hourly_totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        landing_date = to_date("landed_at")
        lag_days = datediff(landing_date, "dt")
        return stream.select(
            landing_date.alias("landing_date"),
            hour("landed_at").alias("landing_hour"),
            lit(1).alias("n_records"),
            when(lag_days > 0, 1).otherwise(0).alias("n_late"),
            lag_days.alias("max_lag_days"),
            col("dt").alias("oldest_dt"),
            col("dt").alias("newest_dt"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.append(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.hours.read(spark)


def stream_landing_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``raw_products`` in arrival order and return one row for each hour with records."""
    arrivals = read_table(spark, sf_dir, "raw_products").select("dt", "landed_at")
    return replay(
        arrivals, to_epoch_seconds("landed_at"), LandingMonitor(new_scratch_path(spark))
    )
