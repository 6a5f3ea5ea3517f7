"""Update the clean zone incrementally as raw files arrive, including late and redelivered files."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.days import distinct_days
from shelfline.plans.cleaning.incremental import IncrementalCleanZone
from shelfline.scratch import new_scratch_path
from shelfline.sources.clean_zone import scan_clean_days
from shelfline.sources.raw_zone import parse_lines
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob, replay, to_epoch_seconds


class LineCleaner(StreamJob):
    """Merges each micro-batch into the affected daily partitions.

    Each line is parsed once, and records are deduplicated by day and id. The cost of a batch
    therefore depends on its size and that of its partitions, not on the total records received.
    """

    def __init__(self, root: str, clean_root: str):
        super().__init__(root)
        self.zone = IncrementalCleanZone(clean_root)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.zone.merge_days(parse_lines(batch), distinct_days(batch))

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_clean_days(spark, self.zone.root)


def stream_clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream ``raw_lines`` into a clean zone and return the cleaned products."""
    job = LineCleaner(new_scratch_path(spark), Stores.scratch(spark).clean)
    products = replay(
        read_table(spark, sf_dir, "raw_lines"), to_epoch_seconds("landed_at"), job
    )
    return products.select(
        "dt",
        "id",
        "title",
        "category",
        "brand",
        "price",
        "stock",
        "is_price_reasonable",
    )
