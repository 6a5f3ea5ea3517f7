"""Storage locations for the daily job."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from shelfline.scratch import new_scratch_path
from shelfline.sources.warehouse import CatalogWarehouse, Warehouse


@dataclass(frozen=True)
class Stores:
    """Paths of the raw and clean zones, plus an optional warehouse.

    ``raw_table`` is the path of the raw zone's columnar copy and ``star`` is the path of the star
    schema. Neither is required by the daily job.
    """

    raw: str
    clean: str
    warehouse: Warehouse | None = None
    raw_table: str | None = None
    star: str | None = None

    @classmethod
    def at(
        cls,
        raw_root: str,
        clean_root: str,
        warehouse: Warehouse | None = None,
        raw_prefix: str = "products_api",
        clean_prefix: str = "products_clean",
        raw_table_prefix: str = "products_raw",
        star_prefix: str = "products_star",
    ) -> Self:
        """Build the paths under two roots (e.g. buckets). Only the raw zone uses ``raw_root``."""
        return cls(
            raw=f"{raw_root}/{raw_prefix}",
            clean=f"{clean_root}/{clean_prefix}",
            warehouse=warehouse,
            raw_table=f"{clean_root}/{raw_table_prefix}",
            star=f"{clean_root}/{star_prefix}",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return empty zones and a new table in shared scratch, for a run on exported tables."""
        root = new_scratch_path(spark)
        warehouse = CatalogWarehouse(
            f"products_clean_{uuid.uuid4().hex}", f"{root}/warehouse"
        )
        return cls.at(root, root, warehouse)
