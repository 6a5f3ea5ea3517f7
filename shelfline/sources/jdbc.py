"""An external warehouse accessed over JDBC.

Tasks commit their inserts independently, and a task lost after its commit is retried, which can
duplicate rows. Tasks therefore write to a staging table, whose row counts are validated before it
is loaded into the target table in a single transaction.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json

from shelfline.frames import empty_frame, lower_names
from shelfline.operators.days import rows_per_day
from shelfline.schemas import CLEAN_PRODUCT
from shelfline.sources.partitions import WriteResult
from shelfline.sources.warehouse import day_predicate

REQUIRED_SETTINGS = ("url", "table", "user", "password")
OPTIONAL_SETTINGS = ("connections", "tags_sql")

_ROWS_PER_INSERT = 10_000


class LoadMismatchError(RuntimeError):
    """Raised when the staging table's row counts do not match the source."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """An external table, written by up to ``connections`` concurrent tasks.

    Columns are created in upper case, so that standard SQL can reference them unquoted. ``tags``
    is serialized as JSON; if the table stores it in a semi-structured column, set ``tags_sql`` to
    a conversion such as ``PARSE_JSON(tags)``. Numbers are written as is, so if the database cannot
    store NaN or infinity, a load containing one fails and leaves the table unchanged.
    """

    url: str
    name: str
    user: str
    password: str = field(repr=False)
    connections: int = 8
    tags_sql: str = "tags"

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Self | None:
        """Build a warehouse from ``settings``. Return None if a required one is unset or empty."""
        required = [settings.get(name) for name in REQUIRED_SETTINGS]
        optional = {
            name: settings[name] for name in OPTIONAL_SETTINGS if name in settings
        }
        return cls(*required, **optional) if all(required) else None

    def ensure_table(self, spark: SparkSession) -> None:
        self._write(empty_frame(spark, CLEAN_PRODUCT), self.name, "ignore")

    def append(self, df: DataFrame) -> WriteResult:
        return self._load(df, rows_per_day(df), days_to_clear=())

    def replace_days(self, df: DataFrame, days: Iterable[str] = ()) -> WriteResult:
        counts = rows_per_day(df)
        return self._load(df, counts, days_to_clear=sorted({*days, *counts}))

    def days(self, spark: SparkSession) -> list[str]:
        return sorted(self._count_days(spark, self.name))

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        predicates = [
            day_predicate(day) for day in (self.days(spark) if days is None else days)
        ]
        if not predicates:
            return empty_frame(spark, CLEAN_PRODUCT)
        return (
            spark.read.jdbc(
                self.url, self.name, predicates=predicates, properties=self._login
            )
            .transform(lower_names)
            .withColumn("tags", from_json("tags", CLEAN_PRODUCT["tags"].dataType))
            .select(
                [col(column.name).cast(column.dataType) for column in CLEAN_PRODUCT]
            )
        )

    def _load(
        self,
        df: DataFrame,
        expected_counts: dict[str, int],
        days_to_clear: Iterable[str],
    ) -> WriteResult:
        spark = df.sparkSession
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(CLEAN_PRODUCT.names)
        select_list = ", ".join(
            self.tags_sql if c == "tags" else c for c in CLEAN_PRODUCT.names
        )
        self._write(empty_frame(spark, CLEAN_PRODUCT), staging_table, "errorifexists")
        try:
            self._write(df.coalesce(self.connections), staging_table, "append")
            if self._count_days(spark, staging_table) != expected_counts:
                raise LoadMismatchError(
                    f"{staging_table} does not hold exactly the rows that were sent"
                )
            self._commit(
                spark,
                *(
                    f"DELETE FROM {self.name} WHERE {day_predicate(day)}"
                    for day in days_to_clear
                ),
                f"INSERT INTO {self.name} ({columns}) SELECT {select_list} FROM {staging_table}",
            )
        finally:
            self._commit(spark, f"DROP TABLE {staging_table}")
        return WriteResult(sum(expected_counts.values()), list(expected_counts))

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        # Unlike standard SQL, PostgreSQL folds unquoted identifiers to lower case.
        fold_case = str.lower if self.url.startswith("jdbc:postgresql:") else str.upper
        df = df.withColumn("tags", to_json("tags")).toDF(*map(fold_case, df.columns))
        options = {
            "batchsize": _ROWS_PER_INSERT,
            "createTableColumnTypes": fold_case("dt varchar(10)"),
        }
        df.write.options(**options).jdbc(self.url, table, mode, self._login)

    def _count_days(self, spark: SparkSession, table: str) -> dict[str, int]:
        subquery = f"(SELECT dt, COUNT(*) AS n_rows FROM {table} GROUP BY dt) counts"
        counts_df = spark.read.jdbc(self.url, subquery, properties=self._login)
        return {day: int(n_rows) for day, n_rows in counts_df.collect()}

    def _commit(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements that Spark's JDBC source cannot issue, in a single transaction."""
        driver_manager = spark._jvm.java.sql.DriverManager
        connection = driver_manager.getConnection(self.url, self.user, self.password)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    @property
    def _login(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password}
