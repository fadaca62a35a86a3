"""Incremental outage pipeline on Structured Streaming.

Four streaming queries, each with its own checkpoint, run with
``trigger(availableNow=True)`` so one refresh processes exactly the input
that arrived since the previous one and then stops:

1. raw outage files -> raw table (declared schema, rescued text, lineage);
2. raw table -> cleaned outage readings;
3. raw per-utility files -> cleaned utility readings (files grouped by their header);
4. both cleaned tables -> county-day table, through ``foreachBatch``.

County-days cannot be appended: a late line revises a day that is already
stored. Step 4 therefore collects the dates a micro-batch touches (at most
one per calendar day of the span), recomputes those dates from the cleaned
tables and replaces them in the county-day table. Cleaned readings and
county-days are stored by month: raw files arrive monthly (and resends
yearly), so a micro-batch touches whole months anyway, and month folders
keep files large. A recompute reads only the touched months and, within
them, only rows of the touched dates; each touched month of the county-day
table is rewritten with a dynamic partition overwrite, keeping its
untouched dates. Replaying a batch after a failure recomputes the same
dates from the same or newer cleaned rows, so results never double-count,
whatever the lateness of the input.

The raw and cleaned tables hold a folder per micro-batch, which appears complete or
not at all. A repeated micro-batch finds its folder and leaves it, so the streams that
read the table never see a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyrisk.operators.cleaning import clean_readings
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.schema import (
    BRONZE_COLUMNS,
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    COUNTY_DAY_COLUMNS,
    COUNTY_DAY_SCHEMA,
    MAJOR_OUTAGE_THRESHOLD,
    RAW_OUTAGE_SCHEMA,
    RESCUE_COLUMN,
)
from countyrisk.functions.calendar import month_start
from countyrisk.session import use_utc
from countyrisk.sources.ingest import bronze_rows, csv_files_by_header, csv_text_stream, files_by_header, landed_files_stream, with_lineage
from countyrisk.sources.sinks import overwrite_partitions

CLEAN_STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("event_month", T.DateType(), True)])

# Streams name all folder levels of a table.
LOAD_BATCH = T.StructField("load_batch", T.LongType(), True)
CLEAN_STREAM_SCHEMA = T.StructType([*CLEAN_STORED_SCHEMA.fields, LOAD_BATCH])

COUNTY_DAY_STORED_SCHEMA = T.StructType(
    [*COUNTY_DAY_SCHEMA.fields, T.StructField("event_month", T.DateType(), True)]
)

STAGED_SCHEMA = T.StructType([*COUNTY_DAY_STORED_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)])

BRONZE_SCHEMA = T.StructType(
    [
        *RAW_OUTAGE_SCHEMA.fields,
        T.StructField(RESCUE_COLUMN, T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("processing_time", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class PipelinePaths:
    """Where one outage pipeline keeps its tables and stream progress.

    ``landing_root`` is the folder lineage paths are relative to;
    ``outage_source`` and ``provider_source`` are the folders (under it)
    where the two feeds land their CSV files.
    """

    landing_root: str
    outage_source: str
    provider_source: str
    warehouse: str

    @property
    def bronze(self) -> str:
        return f"{self.warehouse}/tables/bronze_outages"

    @property
    def silver_outages(self) -> str:
        return f"{self.warehouse}/tables/silver_outages"

    @property
    def silver_provider(self) -> str:
        return f"{self.warehouse}/tables/silver_provider_outages"

    @property
    def county_days(self) -> str:
        return f"{self.warehouse}/tables/gold_county_day_features"

    @property
    def risk_scores(self) -> str:
        return f"{self.warehouse}/tables/gold_county_risk_scores"

    @property
    def state_summary(self) -> str:
        return f"{self.warehouse}/tables/gold_state_summary"

    @property
    def county_rankings(self) -> str:
        return f"{self.warehouse}/tables/gold_county_rankings"

    @property
    def outage_episodes(self) -> str:
        return f"{self.warehouse}/tables/outage_episodes"

    @property
    def withdrawn(self) -> str:
        return f"{self.warehouse}/tables/_withdrawn_files"

    @property
    def staging(self) -> str:
        return f"{self.warehouse}/staging"

    def checkpoint(self, name: str) -> str:
        return f"{self.warehouse}/checkpoints/{name}"


def run_available(query) -> int:
    """Wait for an available-now query and return how many rows it read."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def append_batch(rows: DataFrame, batch_id: int, table: str, staging: str, partition_by: list[str]) -> None:
    """Add a micro-batch to a table as one folder, unless an earlier attempt has done so."""
    spark, folder = rows.sparkSession, f"{table}/load_batch={batch_id}"
    if table_exists(spark, folder):
        return
    staged = f"{staging}/{table.rpartition('/')[2]}"
    writer = (rows.hint("rebalance", *partition_by) if partition_by else rows).write.mode("overwrite")
    writer.partitionBy(*partition_by).parquet(staged)
    fs, source = _fs_path(spark, staged)
    if not fs.rename(source, _fs_path(spark, folder)[1]):
        raise OSError(f"could not move {staged} to {folder}")


def append_batches(stream: DataFrame, paths: PipelinePaths, table: str, name: str, partition_by: list[str], step=None) -> int:
    """Run an available-now query that adds each micro-batch to ``table``; returns rows read.

    ``step`` turns a micro-batch into the rows to add.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(step(batch) if step else batch, batch_id, table, paths.staging, partition_by)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", paths.checkpoint(name))
    return run_available(writer.trigger(availableNow=True).start())


def _without_withdrawn(spark: SparkSession, paths: PipelinePaths, lines: DataFrame) -> DataFrame:
    """Lines of files that have not been withdrawn."""
    files = withdrawn_files(spark, paths)
    return lines.where(~F.col("source_file").isin(files)) if files else lines


def withdrawn_files(spark: SparkSession, paths: PipelinePaths) -> list[str]:
    """Source files that were withdrawn from this installation."""
    if not table_exists(spark, paths.withdrawn):
        return []
    return sorted(r[0] for r in spark.read.schema("source_file string").json(paths.withdrawn).distinct().collect() if r[0])


def ingest_raw_outages(spark: SparkSession, paths: PipelinePaths, max_files_per_trigger: int | None = 1000) -> int:
    """Append newly landed outage files to the raw table; returns lines read."""
    use_utc(spark)
    names = [f.name for f in RAW_OUTAGE_SCHEMA.fields]
    raw = csv_text_stream(spark, paths.outage_source, names, max_files_per_trigger, keep_malformed=True)
    bronze = bronze_rows(raw, RAW_OUTAGE_SCHEMA, paths.landing_root).select(*BRONZE_COLUMNS)
    return append_batches(_without_withdrawn(spark, paths, bronze), paths, paths.bronze, "bronze_outages", [])


def read_bronze(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(paths.bronze).select(*BRONZE_COLUMNS)


def clean_outage_stream(spark: SparkSession, paths: PipelinePaths) -> int:
    """Append cleaned rows for the raw-table rows added since the last run."""
    use_utc(spark)
    bronze = spark.readStream.schema(T.StructType([*BRONZE_SCHEMA.fields, LOAD_BATCH])).parquet(paths.bronze)
    return append_batches(with_month(clean_readings(bronze)), paths, paths.silver_outages, "silver_outages", ["event_month"])


def clean_provider_stream(spark: SparkSession, paths: PipelinePaths, max_files_per_trigger: int = 1000) -> int:
    """Append cleaned rows of newly landed per-utility files; returns files read.

    Utilities name and order their columns differently. The files of a micro-batch
    are grouped by their header, and each group is read with its own columns.
    """
    use_utc(spark)

    def clean(batch: DataFrame) -> DataFrame:
        files = [r[0] for r in batch.collect()]
        cleaned = batch.sparkSession.createDataFrame([], CLEAN_SCHEMA)
        for header, same in files_by_header(batch.sparkSession, files).items():
            lines = csv_files_by_header(batch.sparkSession, header, same)
            lines = lines.select(*(f"`{c.replace('`', '``')}`" for c in lines.columns if c not in ("source_file", "processing_time")), "_metadata")
            lines = _without_withdrawn(batch.sparkSession, paths, with_lineage(lines, paths.landing_root))
            cleaned = cleaned.unionByName(clean_readings(lines))
        return with_month(cleaned)

    files = landed_files_stream(spark, paths.provider_source, max_files_per_trigger)
    return append_batches(files, paths, paths.silver_provider, "silver_provider", ["event_month"], clean)


def with_month(df: DataFrame) -> DataFrame:
    """Add the month partition column of stored readings and county-days."""
    return df.withColumn("event_month", month_start(F.col("event_date")))


def read_cleaned_by_month(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned-readings table with its month partition column."""
    return spark.read.schema(CLEAN_STORED_SCHEMA).parquet(path).select(*CLEAN_STORED_SCHEMA.names)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned-readings table in the standard column order."""
    return read_cleaned_by_month(spark, path).select(*CLEAN_COLUMNS)


def read_county_days(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The county-day table in the standard column order."""
    return spark.read.schema(COUNTY_DAY_STORED_SCHEMA).parquet(paths.county_days).select(*COUNTY_DAY_COLUMNS)


def _staged_batch(spark: SparkSession, staged: str) -> int | None:
    """The micro-batch whose complete months are staged, None without a finished copy."""
    if not table_exists(spark, f"{staged}/_SUCCESS"):
        return None
    row = spark.read.schema(STAGED_SCHEMA).parquet(staged).select("batch_id").first()
    return row[0] if row else None


def recompute_dates(
    spark: SparkSession,
    paths: PipelinePaths,
    dates: list,
    threshold: int = MAJOR_OUTAGE_THRESHOLD,
    batch_id: int | None = None,
) -> None:
    """Recompute the county-days of ``dates`` and replace them in the table.

    A run stopped while months were being replaced may have removed their old
    rows already. The complete months are therefore staged under the micro-batch's
    id first, and a repeated batch publishes that copy instead of reading the table.

    Only the cleaned-table partitions of ``dates`` are read. The county-day
    table is stored by month, so each touched month is rewritten from the
    recomputed dates plus its untouched dates, staged first so no partition
    is read while it is being overwritten.
    """
    if not dates:
        return
    staged = f"{paths.staging}/county_days"
    if batch_id is not None and _staged_batch(spark, staged) == batch_id:
        _publish_staged(spark, paths, staged)
        return
    months = sorted({d.replace(day=1) for d in dates})
    wanted = F.col("event_date").isin(dates)
    in_months = F.col("event_month").isin(months)
    readings = (
        read_cleaned_by_month(spark, paths.silver_outages)
        .where(in_months & wanted)
        .unionByName(read_cleaned_by_month(spark, paths.silver_provider).where(in_months & wanted))
        .select(*CLEAN_COLUMNS)
    )
    fresh = county_day_rollup(readings, threshold)
    if table_exists(spark, paths.county_days):
        kept = (
            read_county_days(spark, paths)
            .where(month_start(F.col("event_date")).isin(months) & ~wanted)
        )
        fresh = fresh.unionByName(kept)
    staging = with_month(fresh).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    staging.write.mode("overwrite").parquet(staged)
    _publish_staged(spark, paths, staged)


def _publish_staged(spark: SparkSession, paths: PipelinePaths, staged: str) -> None:
    """Replace the staged months in the county-day table."""
    months = spark.read.schema(STAGED_SCHEMA).parquet(staged).drop("batch_id")
    overwrite_partitions(months, paths.county_days, ["event_month"])


def cleaned_rows_stream(spark: SparkSession, paths: PipelinePaths, columns: list[str]) -> DataFrame:
    """Columns of the rows added to both cleaned tables, as a stream."""
    outage, provider = (
        spark.readStream.schema(CLEAN_STREAM_SCHEMA).parquet(path).select(*columns) for path in (paths.silver_outages, paths.silver_provider)
    )
    return outage.unionByName(provider)


def update_county_days(spark: SparkSession, paths: PipelinePaths, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> int:
    """Bring the county-day table up to date with newly cleaned rows."""
    use_utc(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.where(F.col("event_date").isNotNull()).distinct().collect()]
        recompute_dates(batch.sparkSession, paths, dates, threshold, batch_id)

    query = (
        cleaned_rows_stream(spark, paths, ["event_date"])
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", paths.checkpoint("county_days"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file, at any depth."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return bool(fs.listFiles(p, True).hasNext())


def ensure_folders(spark: SparkSession, paths: PipelinePaths) -> None:
    """Create the cleaned-table folders so downstream streams can start
    before a feed has delivered anything."""
    for path in (paths.bronze, paths.silver_outages, paths.silver_provider):
        fs, p = _fs_path(spark, path)
        fs.mkdirs(p)


def latest_commit(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch a streaming query committed, -1 if none."""
    fs, p = _fs_path(spark, f"{checkpoint}/commits")
    if not fs.exists(p):
        return -1
    ids = [s.getPath().getName() for s in fs.listStatus(p)]
    numeric = [int(i) for i in ids if i.isdigit()]
    return max(numeric) if numeric else -1
