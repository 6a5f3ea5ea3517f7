"""A log of auxiliary records, written per batch and queried by day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.frames import empty_frame
from shelfline.operators.days import is_in_days
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.sources.partitions import WriteMetricsCollector


@dataclass(frozen=True)
class BatchLog:
    """An idempotent log of each batch's rows. A replayed batch overwrites its own entry.

    Entries are partitioned by the month of their ``dt``, so a batch that spans many days writes few
    files, and lookups do not slow down as the log grows.
    """

    root: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch's entry and return the affected days."""
        collector = WriteMetricsCollector(df.select(self.schema.names))
        partition_cols = {
            "month": substring_index("dt", "-", 2),
            "batch_id": lit(batch_id),
        }
        writer = collector.rows.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.root
        )
        return collector.result().days

    def read(
        self, spark: SparkSession, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` (all by default), including their ``batch_id``."""
        months = set(filesystem.list_names(spark, self.root, "month="))
        if days is not None:
            months &= {f"month={day.rpartition('-')[0]}" for day in days}
        schema = struct_of(*self.schema, batch_id=LONG)
        if not months:
            return empty_frame(spark, schema)
        reader = spark.read.schema(struct_of(*schema, month=TEXT)).option(
            "basePath", self.root
        )
        df = reader.parquet(*(f"{self.root}/{month}" for month in months)).drop("month")
        return df if days is None else df.where(is_in_days(days))
