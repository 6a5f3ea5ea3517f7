"""Change data capture and product lifecycles from daily snapshots. Missing days are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shelfline.functions.values import join_matching_names
from shelfline.operators.days import distinct_days, build_day_index
from shelfline.plans.snapshots import SNAPSHOT_KEY, daily_rows, product_history_window
from shelfline.sources.tables import read_table

COMPARED_COLUMNS = ("brand", "category", "price", "rating", "stock", "title")


def _index_loaded_days(products: DataFrame) -> DataFrame:
    """Build the day index for ``products``. It has one row per day, so it can be broadcast."""
    return broadcast(build_day_index(products.sparkSession, distinct_days(products)))


def _build_change_record(
    day_col: str, prev_day_col: str, old: Column, new: Column
) -> Column:
    fields = {"dt": col(day_col), "prev_dt": col(prev_day_col), "old": old, "new": new}
    return struct(*(value.alias(name) for name, value in fields.items()))


def build_change_feed(products: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    state = struct("dt", *COMPARED_COLUMNS)
    history = (
        daily_rows(products, *COMPARED_COLUMNS)
        .join(_index_loaded_days(products), "dt")
        .withColumn("earlier", lag(state).over(product_history_window()))
        .withColumn("later_dt", lead("dt").over(product_history_window()))
    )
    prev_state = when(col("earlier.dt") == col("prev_dt"), col("earlier"))
    is_deleted_next_day = ~col("later_dt").eqNullSafe(col("next_dt"))
    changes = array(
        _build_change_record("dt", "prev_dt", prev_state, state),
        when(
            is_deleted_next_day, _build_change_record("next_dt", "dt", state, lit(None))
        ),
    )

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_fields = join_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in COMPARED_COLUMNS}
    )
    return (
        history.select("id", inline(changes))
        .select(
            "dt",
            "id",
            "prev_dt",
            change_kind.alias("change_kind"),
            when(change_kind == "update", changed_fields).alias("changed_fields"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in ("price", "stock")
                for side in ("old", "new")
            ),
        )
        .where("dt IS NOT NULL AND changed_fields IS DISTINCT FROM ''")
    )


def compute_lifecycles(products: DataFrame) -> DataFrame:
    """Return each product's first and last seen dates, listing gaps and active status."""
    day_no = col("day_no")
    gap = coalesce(day_no - lag(day_no).over(product_history_window()) - 1, lit(0))
    return (
        products.select(*SNAPSHOT_KEY)
        .distinct()
        .join(_index_loaded_days(products), "dt")
        .withColumn("gap", gap)
        .groupBy("id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("days_listed"),
            F.sum("gap").alias("days_absent"),
            count_if(col("gap") > 0).alias("n_gaps"),
            F.max("gap").alias("longest_gap"),
            bool_or(col("next_dt").isNull()).alias("is_active"),
        )
    )


def snapshot_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``warehouse_products`` as a feed for systems that want only the changes."""
    return build_change_feed(read_table(spark, sf_dir, "warehouse_products"))


def product_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each product entered and left ``warehouse_products``, and how often it dropped out."""
    return compute_lifecycles(read_table(spark, sf_dir, "warehouse_products"))
