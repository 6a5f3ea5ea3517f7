"""Load the raw zone into a date-partitioned Parquet table with a typed column per JSON key.

The schema is stored only in the Parquet files, so any reader with schema merging can use the table.
Adding a column needs no rewrite. Widening a type rewrites the partitions with the narrower type.

Casting can be lossy: ``7`` in a double column reads back as ``7.0``. The original JSON of such
values is kept in the ``_spellings`` map and used when widening, so load order does not matter.
"""

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lit,
    map_filter,
    map_from_entries,
    nullif,
    struct,
)
from pyspark.sql.types import MapType

from shelfline.frames import empty_frame
from shelfline.functions.json_text import (
    is_json_object,
    build_json_object,
    get_member_types,
    get_object_entries,
    blank_string_values,
    tag_scalars,
    tagged_text,
)
from shelfline.plans.ingest.raw_files import restore_raw_files, recover_raw_zone
from shelfline.plans.loading.raw_columns import RawColumn, evolve_schema
from shelfline.schemas import DOUBLE, LONG, TEXT, struct_of
from shelfline.sources.journal import JournaledRewriter
from shelfline.sources.partitions import (
    repartition_for_write,
    day_folder,
    list_days,
    overwrite_partitions,
    require_days,
    scan_partitions,
)
from shelfline.sources.raw_zone import scan_raw_lines
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)

SPELLINGS = "_spellings"
_TEXT_MAP = MapType(TEXT, TEXT)
_DESCRIPTION = struct_of(
    dt=TEXT,
    field_name=TEXT,
    stored_type=TEXT,
    n_rows=LONG,
    n_values=LONG,
    number_sum=DOUBLE,
)
# Types used to sum numeric columns. Longs are summed as decimals to avoid overflow and rounding.
_SUM_TYPES = {"long": "decimal(28, 0)", "double": "double"}


def _rewriter(root: str) -> JournaledRewriter:
    return JournaledRewriter(
        root,
        lambda rows, days: overwrite_partitions(
            repartition_for_write(rows), root, days
        ),
    )


def _read_stored_columns(
    spark: SparkSession, root: str, days: Collection[str]
) -> list[RawColumn]:
    if not days:
        return []
    reader = spark.read.options(mergeSchema="true", recursiveFileLookup="true")
    schema = reader.parquet(*(day_folder(root, day) for day in days)).schema
    return [RawColumn.of(field) for field in schema if field.name != SPELLINGS]


def _scan(
    spark: SparkSession,
    root: str,
    columns: Iterable[RawColumn],
    days: Iterable[str] | None,
) -> DataFrame:
    schema = struct_of(
        *(column.field for column in columns), **{SPELLINGS: _TEXT_MAP}, dt=TEXT
    )
    return scan_partitions(spark, root, schema, days)


def _collect_types_by_key(lines: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct JSON types of each key; the result has one entry per table column."""
    key_types = lines.select(
        inline(get_member_types(blank_string_values(col("line_text"))))
    ).distinct()
    return dict(key_types.groupBy("key").agg(collect_list("kind")).collect())


def _to_typed_rows(lines: DataFrame, columns: Sequence[RawColumn]) -> DataFrame:
    def get_tagged_value(column: RawColumn) -> Column:
        return col("_members")[column.key]

    def build_original_json_entry(column: RawColumn) -> list[Column]:
        return [
            lit(column.name),
            nullif(tagged_text(get_tagged_value(column)), column.as_json()),
        ]

    parsed = map_from_entries(get_object_entries(tag_scalars(col("line_text"))))
    entries = [
        expr
        for column in columns
        if not column.is_text
        for expr in build_original_json_entry(column)
    ]
    original_json = map_filter(
        create_map(*entries).cast(_TEXT_MAP), lambda _, text: text.isNotNull()
    )
    return (
        lines.select(parsed.alias("_members"), "dt")
        .select(
            *(column.from_tagged(get_tagged_value(column)) for column in columns),
            "_members",
            "dt",
        )
        .select(
            *(column.name for column in columns), original_json.alias(SPELLINGS), "dt"
        )
    )


def _to_json_lines(rows: DataFrame, columns: Iterable[RawColumn]) -> DataFrame:
    values = {c.key: coalesce(col(SPELLINGS)[c.name], c.as_json()) for c in columns}
    return rows.select(build_json_object(values).alias("line_text"), "dt")


def add_raw_days(
    spark: SparkSession, raw_root: str, root: str, days: Collection[str]
) -> list[RawColumn]:
    """Overwrite the partitions for ``days`` from the raw zone; return new or widened columns.

    Each line containing a single JSON object becomes a row; duplicate keys keep the last value.
    No cleaning is applied: non-string values in string columns, arrays and objects are stored as
    JSON text. An interrupted widening loses no partitions. Requires a single writer.
    """
    recover_raw_zone(spark, raw_root)
    require_days(spark, raw_root, days)
    rewriter = _rewriter(root)
    rewriter.recover(spark)

    stored_days = list_days(spark, root)
    stored_columns = _read_stored_columns(spark, root, stored_days)
    lines = scan_raw_lines(spark, raw_root, days).where(
        is_json_object(col("line_text"))
    )
    evolved_columns = evolve_schema(stored_columns, _collect_types_by_key(lines))
    if columns_to_widen := set(stored_columns).difference(evolved_columns):
        retained_days = sorted(set(stored_days).difference(days))
        stale_days = [
            day
            for day in retained_days
            if columns_to_widen & set(_read_stored_columns(spark, root, [day]))
        ]
        log.info(
            "Rewriting %d days to widen %d columns",
            len(stale_days),
            len(columns_to_widen),
        )
        lines = lines.unionByName(
            _to_json_lines(
                _scan(spark, root, stored_columns, stale_days), stored_columns
            )
        )
        rewriter.rewrite(_to_typed_rows(lines, evolved_columns), [*stale_days, *days])
    else:
        rewriter.replace_days(_to_typed_rows(lines, evolved_columns), list(days))
    return [column for column in evolved_columns if column not in stored_columns]


def read_raw_table(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the given days (all by default) using the table's full merged schema."""
    return _scan(
        spark, root, _read_stored_columns(spark, root, list_days(spark, root)), days
    )


def describe_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile each key per non-empty day: stored type, row count, non-null count and sum."""

    def build_column_stats(column: RawColumn) -> Column:
        value = col(column.name)
        sum_type = _SUM_TYPES.get(column.stored_type)
        total = F.sum(value.cast(sum_type)) if sum_type else lit(None)
        return struct(
            lit(column.key).alias("field_name"),
            lit("string" if column.is_text else column.stored_type).alias(
                "stored_type"
            ),
            count("*").alias("n_rows"),
            count(value).alias("n_values"),
            total.cast(DOUBLE).alias("number_sum"),
        )

    columns = _read_stored_columns(spark, root, list_days(spark, root))
    if not columns:
        return empty_frame(spark, _DESCRIPTION)
    column_stats = array(*map(build_column_stats, columns)).alias("fields")
    daily_stats = _scan(spark, root, columns, None).groupBy("dt").agg(column_stats)
    return daily_stats.select("dt", inline("fields"))


def load_evolving_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the table from the first day of ``raw_lines``, load the rest, and profile it."""
    stores = Stores.scratch(spark)
    days = restore_raw_files(read_table(spark, sf_dir, "raw_lines"), stores.raw)
    for batch in filter(None, (days[:1], days[1:])):
        add_raw_days(spark, stores.raw, stores.raw_table, batch)
    return describe_raw_table(spark, stores.raw_table)
