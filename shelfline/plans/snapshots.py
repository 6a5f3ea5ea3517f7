"""Deduplicated daily and latest product snapshots.

Retried loads leave duplicate rows for a day and id. Deduplication keeps the highest-ranked row by
price, then stock, then the other columns in table order. A product then has at most one row per
calendar day, so windows over its history are bounded regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.operators.dedup import dedup_by_key
from shelfline.schemas import CLEAN_PRODUCT

SNAPSHOT_KEY = ("id", "dt")
DEDUP_ORDER = (
    "price",
    "stock",
    *(
        name
        for name in CLEAN_PRODUCT.names
        if name not in ("price", "stock", *SNAPSHOT_KEY)
    ),
)


def _get_tiebreak_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Prune ``DEDUP_ORDER`` after the last requested column; the rest cannot affect the result."""
    if not columns:
        return DEDUP_ORDER
    return DEDUP_ORDER[: max(map(DEDUP_ORDER.index, columns)) + 1]


def daily_rows(products: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id`` and ``dt``, with ``columns`` (all by default)."""
    order_cols = _get_tiebreak_columns(columns)
    deduplicated = dedup_by_key(
        products.select(*SNAPSHOT_KEY, *order_cols), SNAPSHOT_KEY
    )
    return deduplicated.select(*SNAPSHOT_KEY, *(columns or order_cols))


def get_daily_prices(products: DataFrame) -> DataFrame:
    """Return the same prices as :func:`daily_rows`, using a max aggregate to avoid a sort."""
    return products.groupBy(*SNAPSHOT_KEY).agg(F.max("price").alias("price"))


def latest_rows(products: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each non-null id, with ``columns`` (all by default)."""
    order_cols = _get_tiebreak_columns(columns)
    deduplicated = dedup_by_key(
        products.where("id IS NOT NULL").select(*SNAPSHOT_KEY, *order_cols), ["id"]
    )
    return deduplicated.select(*SNAPSHOT_KEY, *(columns or order_cols))


def product_history_window() -> WindowSpec:
    """Return a window over each product's daily rows, ordered by date."""
    return Window.partitionBy("id").orderBy("dt")
