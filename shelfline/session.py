"""Build a Spark session with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "shelfline",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing each column expression's Python call site takes longer than a small daily batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages, batches and passes generate identical code. These let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session. ``settings``, such as object store options, override defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()
