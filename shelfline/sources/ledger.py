"""A merge-on-read table that a stream updates by appending each batch's changes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.frames import empty_frame

ENTRIES_PER_COMPACTION = 4

_PREFIX = "batches-"


class _Entry(NamedTuple):
    first_batch: int
    last_batch: int
    path: str


class Ledger:
    """Stores one entry per batch and combines the entries with ``merge`` on read.

    ``merge`` reduces rows of ``schema`` to one per key, and must give the same result when applied
    incrementally. The newest entries are compacted once their total size reaches that of the
    preceding entry, so a row is rewritten only O(log n) times and readers open few entries.

    There must be a single writer. It deletes its own entries one compaction after they are
    superseded, but never deletes those of an earlier run.
    """

    def __init__(
        self, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
    ):
        self.root = root
        self.schema = schema
        self.merge = merge
        self._written: list[filesystem.ManagedFolder] = []

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's rows atomically. Replaying a batch is idempotent."""
        spark = changes.sparkSession
        self._write(changes, batch_id, batch_id)
        entries = self._entries(spark)
        if to_compact := self._due_for_folding(spark, entries):
            self._remove_own_except({entry.path for entry in entries})
            self._write(
                self._rows(spark, to_compact),
                to_compact[0].first_batch,
                to_compact[-1].last_batch,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current table state by merging all committed batches."""
        return self.merge(self._rows(spark, self._entries(spark))).select(
            self.schema.names
        )

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        spark = df.sparkSession
        folder = filesystem.ManagedFolder(
            spark, self.root, f"{_PREFIX}{first_batch}-{last_batch}-"
        )
        self._written.append(folder)
        self.merge(df).select(self.schema.names).write.mode("append").parquet(
            folder.path
        )
        filesystem.write_marker(spark, folder.path, filesystem.COMPLETE_MARKER)

    def _rows(self, spark: SparkSession, entries: list[_Entry]) -> DataFrame:
        if not entries:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(entry.path for entry in entries)
        )

    def _entries(self, spark: SparkSession) -> list[_Entry]:
        """Return the fewest committed entries that cover every batch exactly once, oldest first."""
        names = filesystem.list_names(spark, self.root, _PREFIX)
        candidates = [
            _Entry(*map(int, name.split("-")[1:3]), f"{self.root}/{name}")
            for name in names
        ]
        entries: list[_Entry] = []
        for entry in sorted(
            candidates, key=lambda entry: (entry.first_batch, -entry.last_batch)
        ):
            is_covered = entries and entry.first_batch <= entries[-1].last_batch
            if not is_covered and filesystem.has_marker(
                spark, entry.path, filesystem.COMPLETE_MARKER
            ):
                entries.append(entry)
        return entries

    def _due_for_folding(
        self, spark: SparkSession, entries: list[_Entry]
    ) -> list[_Entry]:
        sizes = [filesystem.size_in_bytes(spark, entry.path) for entry in entries]
        for start in range(len(entries) - ENTRIES_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return entries[start:]
        return []

    def _remove_own_except(self, active_paths: set[str]) -> None:
        for folder in [
            folder for folder in self._written if folder.path not in active_paths
        ]:
            folder.remove()
            self._written.remove(folder)
