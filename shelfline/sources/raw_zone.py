"""Read and write the raw zone: gzipped JSON Lines files partitioned by day."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shelfline import filesystem
from shelfline.frames import lower_names, get_shuffle_partitions
from shelfline.functions.json_text import (
    has_overflowed,
    is_json_object,
    may_be_respelled,
    parse_object,
    quote_numbers,
)
from shelfline.schemas import DIMENSIONS, RAW_RECORD, TEXT, struct_of
from shelfline.sources.journal import JournaledRewriter
from shelfline.sources.partitions import (
    FileFormat,
    WriteResult,
    append_partitions,
    repartition_for_write,
    day_folder,
    list_days,
    overwrite_partitions,
    scan_partitions,
)

STORED_LINE = struct_of(line_text=TEXT, dt=TEXT)

SUFFIX = ".json.gz"

# Suffix set by Spark's text writer. Files are renamed after the write but are readable before that.
_TEXT_WRITER_SUFFIX = ".txt.gz"

_JSON_FORMAT = FileFormat("json", {"compression": "gzip", "ignoreNullFields": "false"})
_FILE_GLOB = f"*{{{SUFFIX},{_TEXT_WRITER_SUFFIX}}}"
_TEXT_FORMAT = FileFormat(
    "text", {"compression": "gzip", "lineSep": "\n", "pathGlobFilter": _FILE_GLOB}
)

# These fields are always read as doubles, so their original number formatting does not matter.
_DECIMAL_FIELDS = ("price", "rating", "weight", *DIMENSIONS)

_BYTE_ORDER_MARK = "\ufeff"
_CORRUPT_RECORD_COLUMN = "_unreadable_line"


def _with_json_keys(records: DataFrame, schema: StructType) -> DataFrame:
    keys = [*schema.names, "dt"]
    return records.select(*map(str.lower, keys)).toDF(*keys)


def _replace_records(rows: DataFrame, root: str, days: Collection[str]) -> WriteResult:
    return overwrite_partitions(
        repartition_for_write(rows),
        root,
        days,
        _JSON_FORMAT,
        store_empty_days=True,
        counted_days=days,
    )


def _rewriter(root: str) -> JournaledRewriter:
    return JournaledRewriter(
        root, lambda rows, days: _replace_records(rows, root, days)
    )


def write_raw_jsonl(
    records: DataFrame,
    root: str,
    days: Collection[str] = (),
    schema: StructType = RAW_RECORD,
) -> WriteResult:
    """Overwrite the partitions in ``records`` and truncate any of ``days`` with no records.

    Each line contains every key in ``schema``, with explicit nulls and unescaped non-ASCII text.
    Gzip is not splittable, so large partitions are written as multiple files.
    """
    return _replace_records(_with_json_keys(records, schema), root, days)


def rewrite_raw_jsonl(
    records: DataFrame, root: str, days: Iterable[str], schema: StructType = RAW_RECORD
) -> None:
    """Crash-safe :func:`write_raw_jsonl` for records read from the partitions being overwritten."""
    _rewriter(root).rewrite(_with_json_keys(records, schema), days)


def recover_raw_rewrites(spark: SparkSession, root: str) -> None:
    """Complete an interrupted :func:`rewrite_raw_jsonl`."""
    _rewriter(root).recover(spark)


def append_raw_jsonl(
    records: DataFrame, root: str, schema: StructType = RAW_RECORD
) -> WriteResult:
    """Append records to their partitions in the same format as :func:`write_raw_jsonl`."""
    return append_partitions(
        repartition_for_write(_with_json_keys(records, schema)), root, _JSON_FORMAT
    )


def _prepare_lines_for_write(lines: DataFrame, max_lines: int) -> DataFrame:
    """Assign lines to write tasks and make sure they round-trip unchanged.

    Readers strip a byte-order mark (BOM) at the start of a file, so an extra BOM is prepended when
    a file's first line already starts with one.
    """
    n_tasks = get_shuffle_partitions(lines)
    text = col("line_text")
    hash_cols = [name for name in lines.columns if name != "line_text"]
    row_index = row_number().over(Window.partitionBy("dt", "task").orderBy("task")) - 1
    needs_bom = (col("place") % max_lines == 0) & text.startswith(_BYTE_ORDER_MARK)
    escaped_text = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), text)).otherwise(text)
    return (
        lines.select(
            *STORED_LINE.names, pmod(F.hash(*hash_cols), lit(n_tasks)).alias("task")
        )
        .repartitionById(n_tasks, col("task"))
        .withColumn("place", row_index)
        .sortWithinPartitions("dt", "place")
        .select(escaped_text.alias("line_text"), "dt")
    )


def write_raw_lines(
    lines: DataFrame, root: str, max_lines: int, *, append: bool = False
) -> WriteResult:
    """Write ``line_text`` verbatim, with at most ``max_lines`` lines per file.

    Partitions are overwritten unless ``append`` is set. Lines with the same values for ``dt`` and
    any extra columns are written by the same task.
    """
    file_format = FileFormat(
        "text", {**_TEXT_FORMAT.options, "maxRecordsPerFile": str(max_lines)}
    )
    write_fn = append_partitions if append else overwrite_partitions
    result = write_fn(
        _prepare_lines_for_write(lines, max_lines), root, file_format=file_format
    )
    _rename_text_files(lines.sparkSession, root, result.days)
    return result


def write_json_lines(
    lines: DataFrame, root: str, days: Collection[str] = ()
) -> WriteResult:
    """Like :func:`write_raw_jsonl`, for records already serialized as JSON in ``line_text``."""
    rows = repartition_for_write(lines.select(STORED_LINE.names))
    result = overwrite_partitions(
        rows, root, days, _TEXT_FORMAT, store_empty_days=True, counted_days=days
    )
    _rename_text_files(lines.sparkSession, root, {*days, *result.days})
    return result


def _rename_text_files(spark: SparkSession, root: str, days: Iterable[str]) -> None:
    for day in days:
        for path in list_raw_files(spark, root, day):
            if path.endswith(_TEXT_WRITER_SUFFIX):
                filesystem.rename(
                    spark, path, path.removesuffix(_TEXT_WRITER_SUFFIX) + SUFFIX
                )


def list_raw_files(spark: SparkSession, root: str, day: str) -> list[str]:
    """Return the paths of the data files in one day's partition."""
    folder = day_folder(root, day)
    names = filesystem.list_names(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if name.endswith((SUFFIX, _TEXT_WRITER_SUFFIX))
    ]


def scan_raw_lines(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the lines for ``days`` (default: all) as ``line_text`` and ``dt``."""
    return scan_partitions(spark, root, STORED_LINE, days, _TEXT_FORMAT)


def _has_lossy_number_parse(record: Column, schema: StructType) -> Column:
    """Check whether Spark's reformatting of an unquoted number would change the record's values."""
    is_lossy = lit(False)
    string_fields = [field.name for field in schema if field.dataType == TEXT]
    for predicate, is_decimal in ((has_overflowed, True), (may_be_respelled, False)):
        if values := [
            record[name]
            for name in string_fields
            if (name in _DECIMAL_FIELDS) == is_decimal
        ]:
            is_lossy |= exists(array(*values), predicate)
    for field in schema:
        if field.dataType == ArrayType(TEXT):
            is_lossy |= exists(record[field.name], may_be_respelled)
        elif isinstance(field.dataType, StructType):
            is_lossy |= _has_lossy_number_parse(record[field.name], field.dataType)
    return is_lossy


def parse_lines(lines: DataFrame, schema: StructType = RAW_RECORD) -> DataFrame:
    """One record, with its ``dt``, for each line that is one valid JSON object."""

    def is_lossy(record: Column) -> Column:
        return _has_lossy_number_parse(record, schema)

    # The explode stops the optimizer from duplicating the parse expression in the filter below.
    record = explode(array(parse_object(col("line_text"), schema, is_lossy)))
    return (
        lines.select(record.alias("record"), "dt")
        .where(col("record").isNotNull())
        .select("record.*", "dt")
        .transform(lower_names)
    )


def scan_raw_verbatim(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`scan_raw_jsonl`, but also keep unquoted decimals as written, e.g. ``1.50``."""
    lines = scan_raw_lines(spark, root)
    return parse_lines(lines.withColumn("line_text", quote_numbers(col("line_text"))))


def _with_inferred_schema(
    spark: SparkSession, root: str, days: Collection[str]
) -> DataFrame:
    options = {
        "pathGlobFilter": _FILE_GLOB,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    reader = spark.read.options(
        **options, allowSingleQuotes="false", recursiveFileLookup="true"
    )
    lines = scan_raw_lines(spark, root, days).where(is_json_object(col("line_text")))
    if lines.isEmpty():
        return lines.select("dt")
    schema = (
        reader.json([day_folder(root, day) for day in days])
        .drop(_CORRUPT_RECORD_COLUMN, "dt")
        .schema
    )
    return lines.withColumn("record", from_json("line_text", schema)).select(
        "record.*", "dt"
    )


def scan_raw_jsonl(
    spark: SparkSession,
    root: str,
    days: Iterable[str] | None = None,
    schema: StructType | None = RAW_RECORD,
) -> DataFrame:
    """Read the records for ``days`` (default: all), skipping malformed lines.

    With ``schema=None`` the schema is inferred, which requires an extra pass over the data.
    """
    if schema is None:
        stored_days = set(list_days(spark, root))
        return _with_inferred_schema(
            spark, root, stored_days if days is None else stored_days & set(days)
        )
    return parse_lines(scan_raw_lines(spark, root, days), schema)
