"""A versioned Parquet table with atomic full overwrites."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.frames import empty_frame

# A version stays readable while the next two are published.
RETAINED_VERSIONS = 3

_NOTE = "note"


class VersionedTable:
    """Writes each version to a new directory and commits it with a completion marker.

    A version can therefore be derived from the previous one, which stays readable if the write
    fails. Only a single writer is supported. It deletes its own expired versions, but never those
    from an earlier run.
    """

    def __init__(self, root: str, schema: StructType):
        self.root = root
        self.schema = schema
        self._published: deque[filesystem.ManagedFolder] = deque()

    def version(self, spark: SparkSession) -> int:
        """Return the current zero-based version number, or -1 if nothing has been published."""
        return self._current(spark)[0]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version."""
        _, folder_name = self._current(spark)
        if folder_name is None:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/{folder_name}")

    def note(self, spark: SparkSession) -> str:
        """Return the note published with the current version."""
        _, folder_name = self._current(spark)
        if folder_name is None:
            return ""
        return filesystem.read_metadata(spark, f"{self.root}/{folder_name}", _NOTE)

    def publish(self, df: DataFrame, note: str = "") -> None:
        """Commit ``df`` as the next version, storing a short ``note`` as metadata."""
        spark = df.sparkSession
        folder = filesystem.ManagedFolder(
            spark, self.root, f"version-{self.version(spark) + 1:010d}-"
        )
        df.select(self.schema.names).write.mode("append").parquet(folder.path)
        filesystem.write_metadata(spark, folder.path, _NOTE, note)
        filesystem.write_marker(spark, folder.path, filesystem.COMPLETE_MARKER)
        self._published.append(folder)
        if len(self._published) > RETAINED_VERSIONS:
            self._published.popleft().remove()

    def _current(self, spark: SparkSession) -> tuple[int, str | None]:
        for name in reversed(filesystem.list_names(spark, self.root, "version-")):
            if filesystem.has_marker(
                spark, f"{self.root}/{name}", filesystem.COMPLETE_MARKER
            ):
                return int(name.split("-")[1]), name
        return -1, None
