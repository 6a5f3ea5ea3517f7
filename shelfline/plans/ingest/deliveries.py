"""Audit raw file deliveries for late arrivals and duplicate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    datediff,
    nullif,
    struct,
    to_date,
    xxhash64,
)

from shelfline.operators.hot_keys import with_group_aggregates
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Return the line count, arrival lag and original file (for duplicates) per day and file.

    Files are compared by two 64-bit fingerprints aggregated from line hashes in any order. This
    avoids shuffling the text or collecting a whole file in one task.
    """
    file_stats = materialize(
        lines.groupBy("dt", "file_path").agg(
            count("*").alias("n_lines"),
            F.max("landed_at").alias("landed_at"),
            bit_xor(xxhash64("line_no", "line_text")).alias("fingerprint_1"),
            bit_xor(xxhash64("line_text", "line_no")).alias("fingerprint_2"),
        )
    )
    with_first_delivery = with_group_aggregates(
        file_stats,
        ["dt", "fingerprint_1", "fingerprint_2"],
        col("file_path"),
        first=(F.min, struct("landed_at", "file_path")),
    )
    return with_first_delivery.select(
        "dt",
        "file_path",
        "n_lines",
        datediff(to_date("landed_at"), "dt").alias("lag_days"),
        nullif(col("first.file_path"), col("file_path")).alias("copy_of"),
    )


def raw_file_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which files in ``raw_lines`` arrived late or duplicate an earlier file."""
    return audit_deliveries(read_table(spark, sf_dir, "raw_lines"))
