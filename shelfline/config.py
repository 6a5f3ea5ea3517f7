"""Deployment configuration, read from a JSON file and environment variables."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from shelfline.operators.checks import Check
from shelfline.plans.ingest.live import CatalogApi
from shelfline.plans.quality.gate import MAX_ROWS_PER_DAY, build_load_checks
from shelfline.sources.jdbc import JdbcWarehouse
from shelfline.sources.stores import Stores
from shelfline.sources.warehouse import CatalogWarehouse, Warehouse

# JDBC credentials come from environment variables to keep them out of the config file.
USER_ENV_VAR = "SHELFLINE_JDBC_USER"
PASSWORD_ENV_VAR = "SHELFLINE_JDBC_PASSWORD"

_PREFIXES = ("raw_prefix", "clean_prefix", "raw_table_prefix", "star_prefix")


def _build_warehouse(
    settings: Mapping[str, str], environment: Mapping[str, str]
) -> Warehouse | None:
    if "url" in settings:
        user = environment.get(USER_ENV_VAR)
        password = environment.get(PASSWORD_ENV_VAR)
        return JdbcWarehouse.from_settings(
            {**settings, "user": user, "password": password}
        )
    if settings.get("table"):
        return CatalogWarehouse(settings["table"], settings.get("location"))
    return None


@dataclass(frozen=True)
class Config:
    """A deployment's source API, storage locations, data quality checks and Spark settings."""

    api: CatalogApi | None
    stores: Stores
    checks: tuple[Check, ...]
    spark: Mapping[str, object]

    @classmethod
    def load(cls, path: str, environment: Mapping[str, str] = os.environ) -> Self:
        """Read a configuration file. Only ``raw_root`` and ``clean_root`` are required."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        warehouse = _build_warehouse(settings.get("warehouse", {}), environment)
        prefixes = {key: settings[key] for key in _PREFIXES if key in settings}
        return cls(
            api=CatalogApi(**settings["api"]) if "api" in settings else None,
            stores=Stores.at(
                settings["raw_root"], settings["clean_root"], warehouse, **prefixes
            ),
            checks=build_load_checks(
                settings.get("max_rows_per_day", MAX_ROWS_PER_DAY)
            ),
            spark=settings.get("spark", {}),
        )
