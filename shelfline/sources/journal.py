"""Crash-safe, in-place partition rewrites using a write-ahead journal.

Spark overwrites a partition by deleting its directory and renaming the new one into place, so a
crash between the two would lose the only copy of the data. The new rows are therefore written to a
journal first. The next operation on the dataset finds the pending journal and replays it.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline import filesystem

log = logging.getLogger(__name__)

_DAYS = "days"
_RECOVERED = "recovered"


def recover_journals(
    spark: SparkSession, journal_root: str, replay: Callable[[str], object]
) -> None:
    """Replay each fully written journal that an interrupted run left in ``journal_root``, once."""
    for name in filesystem.list_names(spark, journal_root):
        journal = f"{journal_root}/{name}"
        is_complete = filesystem.has_marker(spark, journal, filesystem.COMPLETE_MARKER)
        if is_complete and not filesystem.has_marker(spark, journal, _RECOVERED):
            replay(journal)
            filesystem.write_marker(spark, journal, _RECOVERED)
            log.warning(
                "Finished the interrupted work of %s, which may now be deleted", journal
            )


@dataclass(frozen=True)
class JournaledRewriter:
    """Runs ``replace_days(df, days)`` on the dataset at ``root`` with a write-ahead journal.

    There must be a single writer, and every write to the dataset must call :meth:`recover` first.
    """

    root: str
    replace_days: Callable[[DataFrame, list[str]], object]

    def rewrite(self, df: DataFrame, days: Iterable[str]) -> None:
        """Overwrite ``days`` with ``df``, which may be derived from the dataset itself."""
        spark = df.sparkSession
        journal = filesystem.ManagedFolder(spark, self._journals)
        df.write.mode("append").parquet(journal.path)
        filesystem.write_metadata(spark, journal.path, _DAYS, " ".join(days))
        filesystem.write_marker(spark, journal.path, filesystem.COMPLETE_MARKER)
        self._apply(spark, journal.path)
        journal.remove()

    def recover(self, spark: SparkSession) -> None:
        """Complete an interrupted rewrite."""
        recover_journals(
            spark, self._journals, lambda journal: self._apply(spark, journal)
        )

    def _apply(self, spark: SparkSession, journal: str) -> None:
        days = filesystem.read_metadata(spark, journal, _DAYS).split()
        self.replace_days(spark.read.parquet(journal), days)

    @property
    def _journals(self) -> str:
        return f"{self.root}/_rewrites"
