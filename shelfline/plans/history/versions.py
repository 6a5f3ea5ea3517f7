"""SCD Type 2 history table with one row per product version and its validity period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from shelfline.operators.days import distinct_days, is_in_days
from shelfline.plans.snapshots import daily_rows
from shelfline.schemas import CLEAN_PRODUCT, INT, LONG, TEXT, select_fields, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import VersionedTable

TRACKED_COLUMNS = ("title", "category", "brand", "price")

# ``valid_to`` is exclusive and null for the open version. ``n_days`` counts the days on which the
# version was seen, the last of which is ``last_seen``.
PRODUCT_VERSION = struct_of(
    *struct_of(id=LONG, version_no=INT),
    *select_fields(CLEAN_PRODUCT, *TRACKED_COLUMNS),
    valid_from=TEXT,
    valid_to=TEXT,
    n_days=LONG,
    last_seen=TEXT,
)


class BackfillError(ValueError):
    """Raised when an unmerged day is older than the latest merged day."""


class HistoryTable:
    """SCD Type 2 product history stored at ``root``.

    Each merge publishes the open versions and the versions it closed. The next merge archives the
    closed versions, so they are not repeatedly rewritten as the history grows.
    """

    def __init__(self, root: str):
        self.recent = VersionedTable(f"{root}/recent", PRODUCT_VERSION)
        self._archive = f"{root}/closed"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all open and closed versions."""
        recent_df = self.recent.read(spark)
        n_archived_merges = self.recent.version(spark)
        if n_archived_merges < 1:
            return recent_df
        archive_paths = [f"{self._archive}/merge-{i}" for i in range(n_archived_merges)]
        return recent_df.union(
            spark.read.schema(PRODUCT_VERSION).parquet(*archive_paths)
        )

    def merge(self, products: DataFrame) -> None:
        """Merge the days that are not yet in the history. This operation is idempotent.

        Raises :class:`BackfillError` and merges nothing if a new day precedes the latest merged
        day. Versions do not record every snapshot date, so a backfill requires a full rebuild.
        """
        spark = products.sparkSession
        merged_days = self.recent.note(spark).split()
        new_days = sorted(set(distinct_days(products)).difference(merged_days))
        if not new_days:
            return
        if merged_days and new_days[0] < merged_days[-1]:
            raise BackfillError(
                f"{new_days[0]} is new, but the history has reached {merged_days[-1]}"
            )
        recent_df = self.recent.read(spark)
        if merged_days:
            archive_path = f"{self._archive}/merge-{self.recent.version(spark)}"
            recent_df.where("valid_to IS NOT NULL").write.mode("overwrite").parquet(
                archive_path
            )
        updated_df = apply_scd2_snapshots(
            recent_df.where("valid_to IS NULL"), products.where(is_in_days(new_days))
        )
        self.recent.publish(updated_df, note=" ".join([*merged_days, *new_days]))


def apply_scd2_snapshots(open_versions: DataFrame, products: DataFrame) -> DataFrame:
    """Apply later snapshots to the open versions, extending or closing them and adding new ones.

    A new version starts when a tracked column changes. Missing days do not close a version.
    """
    snapshots = daily_rows(products, *TRACKED_COLUMNS).select(
        "id",
        *TRACKED_COLUMNS,
        col("dt").alias("valid_from"),
        col("dt").alias("last_seen"),
        lit(1).alias("n_days"),
    )
    version_window = Window.partitionBy("id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    has_changed = ~tracked_values.eqNullSafe(lag(tracked_values).over(version_window))
    # The open version sorts first and seeds the running sum with its number; each change adds one.
    version_increment = coalesce("version_no", has_changed.cast("int"))
    return (
        open_versions.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("step", version_increment)
        .withColumn("version_no", F.sum("step").over(version_window).cast("int"))
        .groupBy("id", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_days").alias("n_days"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def product_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history of ``warehouse_products`` up to its last day, then merge that day in."""
    products = read_table(spark, sf_dir, "warehouse_products")
    is_last_day = is_in_days(distinct_days(products)[-1:])
    table = HistoryTable(new_scratch_path(spark))
    table.merge(products.where(~is_last_day))
    table.merge(products.where(is_last_day))
    return table.read(spark).drop("last_seen")
