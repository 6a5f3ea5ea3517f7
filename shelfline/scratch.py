"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfline.filesystem import ManagedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def _get_parent_folder(spark: SparkSession) -> str:
    return (
        _scope.get()
        or f"{get_shared_folder(spark)}/shelfline-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    return f"{_get_parent_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames created inside must not outlive it."""
    folder = ManagedFolder(spark, _get_parent_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back.

    This truncates the lineage like a checkpoint, and also gives the planner accurate size
    statistics and enables column pruning downstream.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but delete shuffle files so they do not accumulate across steps.

    By default Spark keeps them until their plan is garbage-collected, which can take half an hour.
    Shuffle cleanup is enabled only for this write, after which the files are no longer needed.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
