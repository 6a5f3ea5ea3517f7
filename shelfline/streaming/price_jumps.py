"""Emit an alert on each daily load when a product's price has at least doubled or halved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lead, when

from shelfline.functions.values import to_epoch_day
from shelfline.plans.snapshots import get_daily_prices, product_history_window
from shelfline.schemas import BOOLEAN, DOUBLE, LONG, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.batch_log import BatchLog
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import VersionedTable
from shelfline.streaming.job import StreamJob, replay

JUMP_FACTOR = 2

PRICE_ALERT = struct_of(
    dt=TEXT, id=LONG, prev_dt=TEXT, prev_price=DOUBLE, price=DOUBLE, direction=TEXT
)
_PRICE_CHANGE = struct_of(*PRICE_ALERT, is_latest=BOOLEAN)


def _find_jumps_and_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the daily prices that are a price jump, the product's latest price, or both."""
    price = col("price")
    prev_price = col("prev_price")
    direction = (
        when(price == prev_price, None)
        .when(price >= prev_price * JUMP_FACTOR, "up")
        .when(price * JUMP_FACTOR <= prev_price, "down")
    )
    changes = prices.withColumns(
        {
            "prev_dt": lag("dt").over(product_history_window()),
            "prev_price": lag("price").over(product_history_window()),
            "is_latest": lead("dt").over(product_history_window()).isNull(),
        }
    )
    return changes.withColumn("direction", direction).where(
        "is_latest OR direction IS NOT NULL"
    )


class PriceJumpAlerter(StreamJob):
    """Compares daily prices with the last known ones. Complete days must arrive in date order.

    Version n of the state table corresponds to batch n, which is how retried batches are detected.
    """

    def __init__(self, root: str):
        super().__init__(root)
        self.steps = VersionedTable(f"{root}/steps", _PRICE_CHANGE)
        self.alerts = BatchLog(f"{root}/alerts", PRICE_ALERT)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.steps.version(spark) < batch_id:
            last_prices = (
                self.steps.read(spark).where("is_latest").select("id", "dt", "price")
            )
            self.steps.publish(
                _find_jumps_and_latest_prices(
                    get_daily_prices(batch).unionByName(last_prices)
                )
            )
        self.alerts.write(
            self.steps.read(spark).where("direction IS NOT NULL"), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.alerts.read(spark).drop("batch_id")


def stream_price_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the days of ``warehouse_products`` in order and return all alerts."""
    prices = read_table(spark, sf_dir, "warehouse_products").select("dt", "id", "price")
    return replay(prices, to_epoch_day("dt"), PriceJumpAlerter(new_scratch_path(spark)))
