"""The Spark catalog warehouse table and a loader that works with any warehouse backend."""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, VariantType

from shelfline.frames import empty_frame, lower_names
from shelfline.operators.days import is_in_days
from shelfline.schemas import CLEAN_PRODUCT
from shelfline.sources.journal import JournaledRewriter
from shelfline.sources.partitions import (
    WriteMetricsCollector,
    WriteResult,
    repartition_for_write,
    list_days,
)

log = logging.getLogger(__name__)

LoadMode = Literal["append", "replace_days"]

WAREHOUSE_PRODUCT = StructType(
    [
        StructField("tags", VariantType()) if f.name == "tags" else f
        for f in CLEAN_PRODUCT
    ]
)


class Warehouse(Protocol):
    """A table of clean products that supports incremental daily loads."""

    name: str

    def ensure_table(self, spark: SparkSession) -> None:
        """Create the 18-column table if it does not exist. An existing table is never altered."""

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table."""

    def replace_days(self, df: DataFrame, days: Iterable[str] = ()) -> WriteResult:
        """Overwrite every day present in ``df`` or listed in ``days``."""

    def days(self, spark: SparkSession) -> list[str]:
        """Return the loaded days in ascending order."""

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all) with the clean zone's schema."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """A Parquet table in Spark's catalog, partitioned by day, with ``tags`` as a variant."""

    name: str
    location: str | None = None

    def ensure_table(self, spark: SparkSession) -> None:
        if not spark.catalog.tableExists(self.name):
            self._create_table(spark)
        self._rewriter(spark).recover(spark)

    def _create_table(self, spark: SparkSession) -> None:
        location_clause = (
            f"LOCATION {_quote_sql_string(self.location)}" if self.location else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({WAREHOUSE_PRODUCT.toDDL()}) "
            f"USING parquet PARTITIONED BY (dt) {location_clause}"
        )
        # Without a persistent metastore, each session must rediscover existing partitions.
        if self.location and list_days(spark, self.location):
            spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame) -> WriteResult:
        return self._insert(df, f"INSERT INTO {self.name}")

    def replace_days(self, df: DataFrame, days: Iterable[str] = ()) -> WriteResult:
        spark = df.sparkSession
        self._require_daily_partitions(spark)
        overwrite_sql = f"INSERT OVERWRITE {self.name}"
        result = self._insert(
            df, f"{overwrite_sql} WITH ('partitionOverwriteMode' = 'dynamic')"
        )
        if empty_days := set(days).difference(result.days):
            empty_df = empty_frame(spark, WAREHOUSE_PRODUCT).drop("dt")
            for day in sorted(empty_days.intersection(self.days(spark))):
                partition = f"PARTITION ({day_predicate(day)})"
                spark.sql(
                    f"{overwrite_sql} {partition} BY NAME SELECT * FROM {{rows}}",
                    rows=empty_df,
                )
        return result

    def rewrite_days(self, df: DataFrame, days: Iterable[str]) -> None:
        """Overwrite ``days`` with rows read from them. :meth:`ensure_table` does crash recovery."""
        self._require_daily_partitions(df.sparkSession)
        self._rewriter(df.sparkSession).rewrite(df, days)

    def days(self, spark: SparkSession) -> list[str]:
        partitions = spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(row.partition.removeprefix("dt=") for row in partitions)

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        df = spark.table(self.name).select(CLEAN_PRODUCT.names)
        if days is not None:
            df = df.where(is_in_days(days))
        return df.withColumn("tags", col("tags").cast("array<string>"))

    def _insert(self, df: DataFrame, statement: str) -> WriteResult:
        metrics = WriteMetricsCollector(
            df.withColumn("tags", col("tags").cast("variant"))
        )
        df.sparkSession.sql(
            f"{statement} BY NAME SELECT * FROM {{rows}}", rows=metrics.rows
        )
        return metrics.result()

    def _describe(self, spark: SparkSession) -> dict:
        return json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _rewriter(self, spark: SparkSession) -> JournaledRewriter:
        root = self.location or self._describe(spark)["location"]
        return JournaledRewriter(
            root, lambda df, days: self.replace_days(repartition_for_write(df), days)
        )

    def _require_daily_partitions(self, spark: SparkSession) -> None:
        """Require a Parquet table partitioned by ``dt``; otherwise an overwrite drops every day."""
        metadata = self._describe(spark)
        partition_cols = [
            name.lower() for name in metadata.get("partition_columns", [])
        ]
        if metadata.get("provider", "").lower() != "parquet" or partition_cols != [
            "dt"
        ]:
            raise ValueError(f"{self.name} is not a Parquet table partitioned by dt")


def day_predicate(day: str) -> str:
    """Return a SQL predicate for one day. Raise if ``day`` is not a valid ISO date."""
    return f"dt = '{date.fromisoformat(day)}'"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_table(
    df: DataFrame,
    target: Warehouse | None,
    mode: LoadMode = "append",
    days: Iterable[str] = (),
    *,
    compact: bool = True,
) -> int:
    """Load clean rows into ``target``, creating the table if needed, and return the row count.

    Columns are matched by name, case-insensitively. ``append`` duplicates rows if a day is loaded
    twice; ``replace_days`` is idempotent and also truncates any of ``days`` with no rows. The load
    is skipped if there is no target, and a failed write raises. ``compact`` repartitions the data
    to avoid small files in a catalog table; it is unnecessary for well-sized daily input files.
    """
    if mode not in ("append", "replace_days"):
        raise ValueError(f"unknown load mode {mode!r}")
    if target is None:
        log.warning("No warehouse is configured; the load is skipped")
        return 0
    target.ensure_table(df.sparkSession)
    df = lower_names(df).select(CLEAN_PRODUCT.names)
    if compact and isinstance(target, CatalogWarehouse):
        df = repartition_for_write(df)
    result = target.append(df) if mode == "append" else target.replace_days(df, days)
    log.info(
        "Loaded %d rows of %d days into %s",
        result.n_rows,
        len(result.days),
        target.name,
    )
    return result.n_rows
