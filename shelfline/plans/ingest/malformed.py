"""Quarantine malformed raw lines that the transform stage would silently drop."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfline.functions.json_text import is_json, is_json_object
from shelfline.operators.days import rows_per_day
from shelfline.schemas import LONG, TEXT, struct_of
from shelfline.scratch import new_scratch_path
from shelfline.sources.partitions import (
    repartition_for_write,
    overwrite_partitions,
    scan_partitions,
)
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)

QUARANTINED_LINE = struct_of(
    file_path=TEXT, line_no=LONG, dt=TEXT, reason=TEXT, line_text=TEXT
)


class LineCounts(NamedTuple):
    """Accepted and quarantined line counts for one day."""

    accepted: int
    quarantined: int


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not one JSON object, labelled blank, not_object or invalid_json."""
    text = col("line_text")
    reason = (
        when(text.rlike(r"\A[ \t]*\z"), "blank")
        .when(is_json(text), "not_object")
        .otherwise("invalid_json")
    )
    malformed_lines = lines.where(~is_json_object(text))
    return malformed_lines.withColumn("reason", reason).select(QUARANTINED_LINE.names)


def quarantine_lines(lines: DataFrame, root: str) -> dict[str, LineCounts]:
    """Overwrite the quarantine partition of each day in ``lines`` and return daily line counts."""
    totals = rows_per_day(lines)
    overwrite_partitions(
        repartition_for_write(find_malformed_lines(lines)), root, totals
    )
    quarantined = rows_per_day(
        scan_partitions(lines.sparkSession, root, QUARANTINED_LINE, totals)
    )
    report = {
        day: LineCounts(n - quarantined.get(day, 0), quarantined.get(day, 0))
        for day, n in totals.items()
    }
    for day, counts in report.items():
        log.info("%s: %d lines accepted, %d quarantined", day, *counts)
    return report


def quarantine_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed lines in ``raw_lines`` and return them with location and reason."""
    root = new_scratch_path(spark)
    quarantine_lines(read_table(spark, sf_dir, "raw_lines"), root)
    return scan_partitions(spark, root, QUARANTINED_LINE)
