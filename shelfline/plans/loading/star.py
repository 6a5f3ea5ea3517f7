"""Reporting star schema: product, category and brand dimensions and a narrow daily fact table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, struct

from shelfline import filesystem
from shelfline.frames import empty_frame
from shelfline.operators.days import distinct_days, is_in_days
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.snapshots import daily_rows
from shelfline.schemas import CLEAN_PRODUCT, LONG, MEASURES, select_fields, struct_of
from shelfline.scratch import materialize
from shelfline.sources.partitions import (
    WriteResult,
    repartition_for_write,
    overwrite_partitions,
    scan_partitions,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table


@dataclass(frozen=True)
class Dimension:
    """A Parquet dimension table with a stable surrogate key per combination of ``columns``.

    Keys are generated rather than hashed, so they never collide, but they may have gaps. Matching
    is null-safe and NaN equals NaN. ``is_skewed`` means one member may match many of a day's rows.
    """

    name: str
    columns: tuple[str, ...]
    is_skewed: bool

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the dimension members and their surrogate keys."""
        schema = struct_of(
            *select_fields(CLEAN_PRODUCT, *self.columns), **{self.key: LONG}
        )
        if not filesystem.list_names(spark, self._folder(root)):
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(self._folder(root))

    def extend(self, df: DataFrame, root: str) -> None:
        """Append new members from ``df``, assigning surrogate keys above the current maximum."""
        existing_df = self.read(df.sparkSession, root)
        max_key = existing_df.agg(coalesce(F.max(self.key), lit(0))).scalar()
        incoming_df = self._packed(df.select(*self.columns)).distinct()
        new_members = incoming_df.join(
            self._packed(existing_df), "_member", "left_anti"
        )
        surrogate_key = max_key + 1 + monotonically_increasing_id()
        new_members.select("_member.*", surrogate_key.alias(self.key)).write.parquet(
            self._folder(root), "append"
        )

    def to_keys(self, df: DataFrame, root: str) -> DataFrame:
        """Replace the dimension attributes in ``df`` with their surrogate key."""
        dim_df = self._packed(self.read(df.sparkSession, root))
        return self._join(self._packed(df), dim_df, "_member").drop("_member")

    def to_values(self, facts: DataFrame, root: str) -> DataFrame:
        """Join the dimension attributes to ``facts`` on the surrogate key."""
        return self._join(facts, self.read(facts.sparkSession, root), self.key)

    def _join(self, df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
        if self.is_skewed:
            return LookupTable.store(dim_df, [join_key]).attach_to(df)
        return df.join(dim_df, join_key)

    def _packed(self, df: DataFrame) -> DataFrame:
        """Pack the dimension attributes into a struct for use as a null-safe join key."""
        return df.withColumn("_member", struct(*self.columns)).drop(*self.columns)

    def _folder(self, root: str) -> str:
        return f"{root}/dim_{self.name}"


PRODUCT = Dimension(
    "product",
    ("id", "title", "tags", "warrantyinformation", "shippinginformation", *MEASURES),
    is_skewed=False,
)
CATEGORY = Dimension("category", ("category",), is_skewed=True)
BRAND = Dimension("brand", ("brand",), is_skewed=True)
STAR_DIMENSIONS = (PRODUCT, CATEGORY, BRAND)

FACT = struct_of(
    *select_fields(CLEAN_PRODUCT, "dt", "price", "rating", "stock"),
    **{dimension.key: LONG for dimension in STAR_DIMENSIONS},
)


def write_star(products: DataFrame, root: str, days: Iterable[str] = ()) -> WriteResult:
    """Write one fact row per day and id, overwriting every day in ``products`` or ``days``.

    Dimensions are append-only and written before the facts, which preserves referential integrity
    and keeps interrupted or repeated runs from creating duplicates. Requires a single writer.
    """
    facts = daily_products = materialize(daily_rows(products))
    for dimension in STAR_DIMENSIONS:
        dimension.extend(daily_products, root)
        facts = dimension.to_keys(facts, root)
    return overwrite_partitions(
        repartition_for_write(facts.select(FACT.names)), f"{root}/facts", days
    )


def read_star(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the facts for the given days (all by default), joined to all three dimensions."""
    facts = scan_partitions(spark, f"{root}/facts", FACT, days)
    for dimension in STAR_DIMENSIONS:
        facts = dimension.to_values(facts, root)
    return facts


def build_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star from ``warehouse_products``, its last day as an increment, and read it."""
    products = read_table(spark, sf_dir, "warehouse_products")
    root = Stores.scratch(spark).star
    days = distinct_days(products)
    for batch in filter(None, (days[:-1], days[-1:])):
        write_star(products.where(is_in_days(batch)), root)
    key_columns = (dimension.key for dimension in STAR_DIMENSIONS)
    return read_star(spark, root).select(
        "dt",
        "id",
        *key_columns,
        "title",
        "category",
        "brand",
        "price",
        "rating",
        "stock",
    )
