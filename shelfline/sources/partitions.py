"""Read and write datasets partitioned by ``dt=<date>``, with per-partition overwrites."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.frames import empty_frame


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read and write options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        return rows.write.format(self.name).options(**self.options).mode(mode)


PARQUET = FileFormat("parquet", {"compression": "snappy"})


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: the total row count, the days written, and any requested per-day counts."""

    n_rows: int
    days: list[str]
    rows_per_day: Mapping[str, int] = field(default_factory=dict)


class WriteMetricsCollector:
    """Observes row counts and distinct days during a write, avoiding a second scan."""

    def __init__(self, rows: DataFrame, counted_days: Iterable[str] = ()):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            count("*").alias("n_rows"),
            collect_set("dt").alias("days"),
            *(
                count_if(col("dt") == day).alias(day)
                for day in sorted(set(counted_days))
            ),
        )

    def result(self) -> WriteResult:
        """Return the metrics, which are available once ``rows`` has been written."""
        metrics = dict(self._observation.get)
        return WriteResult(metrics.pop("n_rows"), sorted(metrics.pop("days")), metrics)


def day_folder(root: str, day: str) -> str:
    """Return the partition path for ``day``."""
    return f"{root}/dt={day}"


def list_days(spark: SparkSession, root: str) -> list[str]:
    """List the days that have a partition, oldest first. A partition may be empty."""
    return [
        name.removeprefix("dt=") for name in filesystem.list_names(spark, root, "dt=")
    ]


def require_days(spark: SparkSession, root: str, days: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` if any of ``days`` has no partition."""
    if missing := set(days).difference(list_days(spark, root)):
        raise FileNotFoundError(f"{root} has no folder for {sorted(missing)}")


def repartition_for_write(rows: DataFrame, n_files: int | None = None) -> DataFrame:
    """Repartition rows to limit the number of output files per day.

    By default Spark sizes the files: a large partition is split, and a small one becomes one file
    unless it hashes to the same task as a large one. ``n_files`` caps the file count per day.
    """
    if n_files is None:
        return rows.hint("rebalance", "dt")
    return rows.repartition("dt", pmod(xxhash64(*rows.columns), lit(n_files)))


def scan_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    days: Iterable[str] | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read the partitions for ``days`` (all by default).

    Missing partitions are skipped, and files in other partitions are never listed.
    """
    existing_days = list_days(spark, root)
    selected_days = (
        existing_days if days is None else sorted(set(days).intersection(existing_days))
    )
    if not selected_days:
        return empty_frame(spark, schema)
    paths = (
        [root]
        if selected_days == existing_days
        else [day_folder(root, day) for day in selected_days]
    )
    reader = spark.read.format(file_format.name).options(
        **file_format.options, basePath=root
    )
    return reader.schema(schema).load(paths).select(schema.names)


def overwrite_partitions(
    rows: DataFrame,
    root: str,
    days: Iterable[str] = (),
    file_format: FileFormat = PARQUET,
    *,
    store_empty_days: bool = False,
    counted_days: Iterable[str] = (),
) -> WriteResult:
    """Overwrite every partition in ``rows`` or ``days``, leaving all others untouched.

    Spark's dynamic overwrite skips partitions without new rows, which would leave stale data in
    place, so those are truncated separately. With ``store_empty_days`` they are also created if
    missing, to record that they were processed.
    """
    collector = WriteMetricsCollector(rows, counted_days)
    writer = file_format.writer(collector.rows, "overwrite").partitionBy("dt")
    writer.option("partitionOverwriteMode", "dynamic").save(root)
    result = collector.result()

    empty_days = set(days).difference(result.days)
    if empty_days and not store_empty_days:
        empty_days.intersection_update(list_days(rows.sparkSession, root))
    for day in sorted(empty_days):
        empty_df = empty_frame(rows.sparkSession, rows.drop("dt").schema)
        file_format.writer(empty_df, "overwrite").save(day_folder(root, day))
    return result


def append_partitions(
    rows: DataFrame, root: str, file_format: FileFormat = PARQUET
) -> WriteResult:
    """Append ``rows`` to their daily partitions."""
    collector = WriteMetricsCollector(rows)
    file_format.writer(collector.rows, "append").partitionBy("dt").save(root)
    return collector.result()
