"""Restore raw zone files from exported lines and compact them.

Compaction first copies the lines to a journal next to the date partitions and deletes it only once
the new files are in place. If compaction is interrupted, the next stage to use the zone restores
the missing lines from the journal. Nothing else may write to a partition during its compaction.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    octet_length,
    spark_partition_id,
)

from shelfline import filesystem
from shelfline.frames import small_frame
from shelfline.operators.hot_keys import LookupTable
from shelfline.plans.results import with_day_totals
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.sources.journal import recover_journals
from shelfline.sources.partitions import list_days, scan_partitions
from shelfline.sources.raw_zone import (
    STORED_LINE,
    list_raw_files,
    recover_raw_rewrites,
    scan_raw_lines,
    write_raw_lines,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)

LINES_PER_COMPACT_FILE = 1_000_000
LINES_PER_LANDED_FILE = 50_000

_JOURNAL_DIR = "_compaction"


def restore_raw_files(lines: DataFrame, raw_root: str) -> list[str]:
    """Write exported lines as small files resembling the originals and return the days written."""
    chunk_no = floor(col("line_no") / LINES_PER_LANDED_FILE)
    chunked_lines = lines.select(
        *STORED_LINE.names, "file_path", chunk_no.alias("piece")
    )
    return write_raw_lines(chunked_lines, raw_root, LINES_PER_LANDED_FILE).days


def _assign_file_numbers(
    spark: SparkSession, journal: str, max_lines: int
) -> DataFrame:
    """Assign each journal line a ``file_no`` so that all but a day's last file are full.

    A line's position within its day is its row index plus the row count of the preceding journal
    files. This avoids sending a whole day through a single task to number its rows.
    """
    lines = (
        spark.read.schema(STORED_LINE)
        .parquet(journal)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    rows_per_file = lines.groupBy("dt", "file_name").count()
    running_total = F.sum("count").over(Window.partitionBy("dt").orderBy("file_name"))
    offsets = rows_per_file.select(
        "dt", "file_name", (running_total - col("count")).alias("rows_before")
    )
    lines_with_offsets = LookupTable.store(offsets, ["dt", "file_name"]).attach_to(
        lines
    )
    file_no = expr(f"(rows_before + row_index) div {max_lines}")
    return lines_with_offsets.select(*STORED_LINE.names, file_no.alias("file_no"))


def recover_raw_zone(spark: SparkSession, raw_root: str) -> None:
    """Restore lines removed from the raw zone by an interrupted compaction or rewrite."""

    def restore_missing_lines(journal: str) -> None:
        existing = scan_raw_lines(spark, raw_root, list_days(spark, journal))
        missing = scan_partitions(spark, journal, STORED_LINE).exceptAll(existing)
        chunked_lines = missing.withColumn("piece", spark_partition_id())
        write_raw_lines(chunked_lines, raw_root, LINES_PER_COMPACT_FILE, append=True)

    recover_raw_rewrites(spark, raw_root)
    recover_journals(spark, f"{raw_root}/{_JOURNAL_DIR}", restore_missing_lines)


def compact_days(
    spark: SparkSession,
    raw_root: str,
    days: Iterable[str] | None = None,
    max_lines: int = LINES_PER_COMPACT_FILE,
) -> int:
    """Compact ``days`` (default: all) into files of up to ``max_lines``; return the line count."""
    recover_raw_zone(spark, raw_root)
    journal = filesystem.ManagedFolder(spark, f"{raw_root}/{_JOURNAL_DIR}")
    lines = scan_raw_lines(spark, raw_root, days)
    lines.write.mode("append").partitionBy("dt").parquet(journal.path)
    filesystem.write_marker(spark, journal.path, filesystem.COMPLETE_MARKER)
    result = write_raw_lines(
        _assign_file_numbers(spark, journal.path, max_lines), raw_root, max_lines
    )
    journal.remove()
    log.info("Compacted %d lines of %d days", result.n_rows, len(result.days))
    return result.n_rows


def compact_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the files in ``raw_lines`` and return before-and-after statistics for each day."""
    lines = read_table(spark, sf_dir, "raw_lines")
    stores = Stores.scratch(spark)
    days = restore_raw_files(lines, stores.raw)
    compact_days(spark, stores.raw)

    counts_before = lines.groupBy("dt").agg(
        count_distinct("file_path").alias("files_before")
    )
    counts_after = small_frame(
        spark,
        [(day, len(list_raw_files(spark, stores.raw, day))) for day in days],
        struct_of(dt=TEXT, files_after=LONG),
    )
    return with_day_totals(
        counts_before.join(counts_after, "dt"),
        scan_raw_lines(spark, stores.raw),
        n_lines=count("*"),
        n_distinct_lines=count_distinct("line_text"),
        text_bytes=F.sum(octet_length("line_text")),
    )
