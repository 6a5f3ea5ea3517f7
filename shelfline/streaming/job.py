"""Shared streaming infrastructure: a checkpointed base job, a file source and replay."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, width_bucket
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.scratch import new_scratch_path, scratch_scope

REPLAY_WAVES = 3


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and state under ``root``.

    Spark retries an uncommitted micro-batch on restart, so :meth:`absorb` must be idempotent for a
    given ``batch_id``, even if the previous attempt partially completed.
    """

    output_mode = "append"

    def __init__(self, root: str):
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored result."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored result of all micro-batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every ``interval`` (e.g. "1 minute")."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._absorb_tidily)
            .start()
        )

    def _absorb_tidily(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.absorb(batch, batch_id)


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files arriving under ``folder``. ``options`` are passed to Spark's reader."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


def replay(
    df: DataFrame, arrival_order: Column, job: StreamJob, n_buckets: int = REPLAY_WAVES
) -> DataFrame:
    """Replay archived rows through a new ``job`` and return its final result.

    Rows are bucketed by the numeric ``arrival_order`` and delivered as files, one bucket at a time.
    The job stops after each bucket and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    min_order, max_order = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    if min_order is not None:
        staging_dir = new_scratch_path(spark)
        input_dir = f"{job.root}/inbox"
        bucket = width_bucket(
            arrival_order, lit(min_order), lit(max_order + 1), n_buckets
        )
        df.withColumn("wave", bucket).write.partitionBy("wave").parquet(staging_dir)
        staged_names = filesystem.list_names(spark, staging_dir)
        filesystem.make_folder(spark, input_dir)
        for name in (f"wave={n}" for n in range(1, n_buckets + 1)):
            if name in staged_names:
                filesystem.rename(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
                job.start(watch_folder(spark, input_dir, df.schema)).awaitTermination()
    return job.read(spark)


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timezone-naive timestamp to epoch seconds, for ordering a replay."""
    return unix_seconds(col(timestamp_col).cast("timestamp"))
