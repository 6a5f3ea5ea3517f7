"""Maintain each product's latest price and stock directly from the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfline.plans.cleaning.products import read_numbers
from shelfline.schemas import DOUBLE, LONG, MAX_PRICE, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.ledger import Ledger
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob, replay, to_epoch_seconds

LATEST_OFFER = struct_of(
    id=LONG, first_dt=TEXT, last_dt=TEXT, title=TEXT, price=DOUBLE, stock=LONG
)


def _get_latest_offers(offers: DataFrame) -> DataFrame:
    latest = F.max(struct("last_dt", "price", "stock", "title"))
    merged = offers.groupBy("id").agg(
        F.min("first_dt").alias("first_dt"), latest.alias("newest")
    )
    return merged.select("id", "first_dt", "newest.*")


class CatalogUpserter(StreamJob):
    """Upserts valid records into a stored table by batch date rather than arrival order.

    The merge uses only min and max, so it is order-independent and idempotent.
    Each micro-batch writes one row per product it contains, regardless of the catalog's size.
    """

    def __init__(self, root: str):
        super().__init__(root)
        self.table = Ledger(f"{root}/catalog", LATEST_OFFER, _get_latest_offers)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            read_numbers(stream)
            .where(f"id IS NOT NULL AND price BETWEEN 0 AND {MAX_PRICE} AND stock >= 0")
            .withColumns({"first_dt": col("dt"), "last_dt": col("dt")})
            .select(LATEST_OFFER.names)
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def stream_upsert_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``raw_products`` in arrival order and return each product's latest valid offer."""
    records = read_table(spark, sf_dir, "raw_products")
    records = records.select("id", "title", "price", "stock", "dt", "landed_at")
    return replay(
        records, to_epoch_seconds("landed_at"), CatalogUpserter(new_scratch_path(spark))
    )
