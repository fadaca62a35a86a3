"""Raw-file ingest: declared schema, rescued text and lineage.

Raw files are read as text columns first. The declared schema is then
applied with Spark expressions: a field whose non-empty text does not fit
its declared type becomes NULL, and the offending text is kept unchanged in
the rescue column. The same function types a raw DataFrame in batch and a
raw stream, so stream and batch results agree.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyrisk.functions.parsing import decimal_number, strict_long
from countyrisk.schema import RESCUE_COLUMN

# CSV conventions of the raw feeds: a header line, fields may be quoted with
# '"' and quotes doubled inside; an unquoted empty field or \N is NULL while a
# quoted "" is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "PERMISSIVE",
}

# Column where the CSV reader keeps a line whose field count does not match.
MALFORMED_LINE = "_malformed_line"


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """The typed value of a text field and whether the text misfits the type."""
    non_empty = text.isNotNull() & (text != F.lit(""))
    if isinstance(data_type, T.StringType):
        return text, F.lit(False)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = strict_long(text).try_cast(data_type)
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        value = decimal_number(text).try_cast(data_type)
    else:
        value = text.try_cast(data_type)
    return value, non_empty & value.isNull()


def apply_declared_schema(
    raw: DataFrame, schema: T.StructType, rescue_column: str = RESCUE_COLUMN
) -> DataFrame:
    """Type the declared fields of a raw text DataFrame and rescue misfits.

    ``raw`` holds every declared field as text (other columns pass through).
    Returns the declared fields with their declared types, followed by the
    rescue column: NULL when every field fit, else a line ``field=text`` for
    each field whose text did not fit, with that text unchanged. When ``raw``
    carries the CSV reader's malformed-line column (a line with too few or
    too many fields), the whole line is kept as ``_line=...``.
    """
    declared = {f.name for f in schema.fields}
    typed_cols = []
    misfit_texts = []
    any_misfit = F.lit(False)
    for field in schema.fields:
        text = F.col(f"`{field.name}`").cast("string")
        value, misfit = _typed(text, field.dataType)
        typed_cols.append(value.alias(field.name))
        misfit_texts.append(F.when(misfit, F.concat(F.lit(f"{field.name}="), text)))
        any_misfit = any_misfit | misfit
    if MALFORMED_LINE in raw.columns:
        misfit_texts.append(F.concat(F.lit("_line="), F.col(MALFORMED_LINE)))
        any_misfit = any_misfit | F.col(MALFORMED_LINE).isNotNull()
    rescued = F.when(any_misfit, F.concat_ws("\n", *misfit_texts)).alias(rescue_column)
    passthrough = [F.col(f"`{c}`") for c in raw.columns if c not in declared and c != MALFORMED_LINE]
    return raw.select(*typed_cols, rescued, *passthrough)


def _strip_root(path: Column, root: str) -> Column:
    """Path of a file relative to a landing root, whatever the URI scheme."""
    bare_root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?(?://[^/]*)?" + re.escape(bare_root) + "/"
    return F.regexp_replace(path, pattern, "")


def with_lineage(df: DataFrame, landing_root: str | None = None) -> DataFrame:
    """Add the source file path and the load time, both as text.

    With ``landing_root`` the path is recorded relative to that folder, so
    lineage does not change when the landing area moves.
    """
    path = F.col("_metadata.file_path")
    if landing_root:
        path = _strip_root(path, landing_root)
    return df.select(
        "*",
        path.cast("string").alias("source_file"),
        F.current_timestamp().cast("string").alias("processing_time"),
    )


def text_schema(columns: list[str], keep_malformed: bool = False) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if keep_malformed:
        fields.append(T.StructField(MALFORMED_LINE, T.StringType(), True))
    return T.StructType(fields)


def landed_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the ``path`` of each newly landed file; the files themselves aren't read."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).where("length > 0").select("path")


def _literal_path(path: str) -> str:
    """The path as a pattern that only it matches."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def files_by_header(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """CSV files grouped by the column names in their first line.

    Only a file's first block is scanned, and a task keeps one line of it.
    """
    if not files:
        return {}
    lines = spark.read.option("recursiveFileLookup", "true").text([_literal_path(f) for f in files])
    lines = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value")
    first = lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in first.collect():
        names = tuple(next(csv.reader([header.removeprefix("\ufeff")]), []))
        found.setdefault(names, []).append(unquote(file))
    return found


def csv_files_by_header(spark: SparkSession, header: tuple[str, ...], files: list[str]) -> DataFrame:
    """All fields of CSV files with the same header as text; of a repeated column name the first counts."""
    names = [name if name and name not in header[:i] else f"_unnamed_{i}" for i, name in enumerate(header)]
    reader = spark.read.schema(text_schema(names)).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    return reader.csv([_literal_path(f) for f in files])


def csv_text_stream(
    spark: SparkSession,
    path: str,
    columns: list[str],
    max_files_per_trigger: int | None = None,
    check_header: bool = True,
    keep_malformed: bool = False,
) -> DataFrame:
    """Stream of newly landed CSV files under ``path``, every field as text.

    Files are found recursively; each is read once, tracked by the query's
    checkpoint. ``max_files_per_trigger`` bounds the size of one micro-batch.
    With ``check_header`` a file whose header names differ from ``columns``
    (for example reordered columns) fails the query instead of being read
    into the wrong fields. With ``keep_malformed`` a line with the wrong
    number of fields is kept whole in an extra column.
    """
    reader = (
        spark.readStream.schema(text_schema(columns, keep_malformed))
        .options(**CSV_OPTIONS)
        .option("columnNameOfCorruptRecord", MALFORMED_LINE)
        .option("recursiveFileLookup", "true")
        .option("enforceSchema", "false" if check_header else "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def csv_text_batch(
    spark: SparkSession, path: str, columns: list[str], keep_malformed: bool = False, check_header: bool = True
) -> DataFrame:
    """All CSV files under ``path`` at once, every field as text."""
    return (
        spark.read.schema(text_schema(columns, keep_malformed))
        .options(**CSV_OPTIONS)
        .option("columnNameOfCorruptRecord", MALFORMED_LINE)
        .option("enforceSchema", "false" if check_header else "true")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def bronze_rows(raw_text: DataFrame, schema: T.StructType, landing_root: str | None = None) -> DataFrame:
    """Raw table rows from raw CSV text: declared fields, rescue, lineage.

    Lineage is taken from the file scan before any projection, because the
    hidden file-metadata column is only visible on the scan itself.
    """
    with_files = with_lineage(raw_text, landing_root)
    names = [f.name for f in schema.fields]
    extra = [MALFORMED_LINE] if MALFORMED_LINE in raw_text.columns else []
    return apply_declared_schema(
        with_files.select(*names, *extra, "source_file", "processing_time"), schema
    )
