"""Revisions of a running installation: withdraw loaded files, change the major-outage threshold.

Both rewrite tables that later refreshes build on. A stopped revision is
recorded, refreshes wait for it, and running it again ends as one complete run would.
The county-day table is written anew beside the old version and then takes its
place, so a reader sees either version whole. Replaced versions stay under
``retired`` in the warehouse until somebody removes them.
"""

from __future__ import annotations

import json
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.functions.calendar import month_start
from countyrisk.operators.rollup import county_day_rollup, major_flag
from countyrisk.schema import CLEAN_COLUMNS, COUNTY_DAY_COLUMNS, HIGH_RISK_THRESHOLD
from countyrisk.session import use_utc
from countyrisk.streaming.pipeline import (
    PipelinePaths,
    _fs_path,
    ensure_folders,
    read_cleaned_by_month,
    read_county_days,
    table_exists,
    update_county_days,
    with_month,
    withdrawn_files,
)
from countyrisk.streaming.refresh import (
    _hold_threshold,
    _read_marker,
    _threshold_path,
    _unfinished_path,
    _write_marker,
    publish_if_changed,
)


def _begin(spark: SparkSession, paths: PipelinePaths, kind: str, details: dict) -> tuple[dict, bool]:
    """Record a revision before it changes anything; returns that of a stopped run, if there is one, and whether."""
    use_utc(spark)
    ensure_folders(spark, paths)
    unfinished = _read_marker(spark, _unfinished_path(paths))
    if unfinished:
        known = json.loads(unfinished)
        if known["kind"] != kind:
            raise RuntimeError(f"Another revision was stopped; run it again first: {unfinished}")
        # Its new county-days may be complete, but not in place.
        if table_exists(spark, f"{_next_days(paths)}/_SUCCESS") and not table_exists(spark, paths.county_days):
            _move(spark, _next_days(paths), paths.county_days)
        return known, True
    # Complete what a stopped refresh left half done, so that all cleaned rows are in the county-days.
    update_county_days(spark, paths, _hold_threshold(spark, paths, None))
    _write_marker(spark, _unfinished_path(paths), json.dumps({"kind": kind} | details))
    return details, False


def _next_days(paths: PipelinePaths) -> str:
    return f"{paths.staging}/next_county_days"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs_path(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_fs_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def replace_county_days(spark: SparkSession, paths: PipelinePaths, days: DataFrame) -> None:
    """Put a new version of the whole county-day table in place of the old one."""
    rows = with_month(days.select(*COUNTY_DAY_COLUMNS))
    rows.hint("rebalance", "event_month").write.mode("overwrite").partitionBy("event_month").parquet(_next_days(paths))
    if table_exists(spark, paths.county_days):
        _move(spark, paths.county_days, f"{paths.warehouse}/retired/county_days-{os.urandom(6).hex()}")
    _move(spark, _next_days(paths), paths.county_days)


def change_major_threshold(
    spark: SparkSession,
    paths: PipelinePaths,
    threshold: int,
    model_uri: str | None = None,
    enable_scoring: str | None = None,
    high_risk_threshold: str | float | None = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Flag all stored county-days by another threshold and rebuild what depends on them.

    Later refreshes keep the new threshold. Scores use the model given here, as a
    refresh does. Returns a row per state: its county-days, and the major ones and
    the counties that had any, before and after; a day without a maximum is never major.
    """
    change, _ = _begin(spark, paths, "threshold", {"before": _hold_threshold(spark, paths, None), "after": threshold})
    if change["after"] != threshold:
        raise RuntimeError(f"A change to {change['after']} was stopped; complete it first")
    if table_exists(spark, paths.county_days):
        flagged = read_county_days(spark, paths).withColumn("major_outage", major_flag(F.col("max_customers_out"), threshold))
        replace_county_days(spark, paths, flagged)
        publish_if_changed(spark, paths, model_uri, enable_scoring, high_risk_threshold, revised=True)
    _write_marker(spark, _threshold_path(paths), str(threshold))
    _write_marker(spark, _unfinished_path(paths), "")
    return threshold_effect(read_county_days(spark, paths), change["before"], threshold)


def threshold_effect(days: DataFrame, before: int, after: int) -> DataFrame:
    """Major county-days and counties with any, per state, under two thresholds."""
    reached = {"before": F.col("max_customers_out") >= before, "after": F.col("max_customers_out") >= after}
    counties = days.groupBy("state", "fips_code").agg(
        F.count("*").alias("county_days"), *(F.count_if(flag).alias(name) for name, flag in reached.items())
    )
    return counties.groupBy("state").agg(
        F.sum("county_days").alias("county_days"),
        *(F.sum(name).alias(f"major_days_{name}") for name in reached),
        *(F.count_if(F.col(name) > 0).alias(f"counties_{name}") for name in reached),
    )


def withdraw_source_files(
    spark: SparkSession,
    paths: PipelinePaths,
    files: list[str],
    model_uri: str | None = None,
    enable_scoring: str | None = None,
    high_risk_threshold: str | float | None = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Take the rows of raw files, named as in ``source_file``, out of every stored table.

    Only data files that hold such rows are rewritten, and only the county-days of
    their dates recomputed. Withdrawn files are recorded, and refreshes don't load them. A
    file that was never loaded, or is withdrawn already, changes nothing. Returns the
    county-day table.
    """
    change, stopped = _begin(spark, paths, "withdrawal", {"files": sorted(set(files))})
    withdrawn, dates_path = sorted({*change["files"], *files}), f"{paths.staging}/withdrawn_dates"
    if set(withdrawn) != set(change["files"]):
        _write_marker(spark, _unfinished_path(paths), json.dumps({"kind": "withdrawal", "files": withdrawn}))
    new = [(f,) for f in withdrawn if f not in withdrawn_files(spark, paths)]
    if new:
        spark.createDataFrame(new, "source_file string").coalesce(1).write.mode("append").json(paths.withdrawn)
    # The dates are kept first: once rows are gone, they can't be looked up again.
    touched = cleaned_rows(spark, paths).where(F.col("source_file").isin(withdrawn)).select("event_date").distinct()
    touched.coalesce(1).write.mode("append" if stopped else "overwrite").parquet(dates_path)
    dates = [r[0] for r in spark.read.schema("event_date date").parquet(dates_path).distinct().collect()]
    for table in (paths.bronze, paths.silver_outages, paths.silver_provider):
        _rewrite_without(spark, table, f"{paths.staging}/rewritten", withdrawn)
    if dates and table_exists(spark, paths.county_days):
        months = sorted({d.replace(day=1) for d in dates})
        left = cleaned_rows(spark, paths).where(F.col("event_month").isin(months) & F.col("event_date").isin(dates))
        fresh = county_day_rollup(left.select(*CLEAN_COLUMNS), _hold_threshold(spark, paths, None))
        untouched = read_county_days(spark, paths).where(~(month_start(F.col("event_date")).isin(months) & F.col("event_date").isin(dates)))
        replace_county_days(spark, paths, untouched.unionByName(fresh))
        publish_if_changed(spark, paths, model_uri, enable_scoring, high_risk_threshold, revised=True)
    _write_marker(spark, _unfinished_path(paths), "")
    return read_county_days(spark, paths)


def cleaned_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """Both cleaned tables as they are stored now."""
    return read_cleaned_by_month(spark, paths.silver_outages).unionByName(read_cleaned_by_month(spark, paths.silver_provider))


def _rewrite_without(spark: SparkSession, table: str, staging: str, withdrawn: list[str]) -> None:
    """Rewrite the data files of a table that hold rows of withdrawn source files.

    A rewritten file takes the place, and the name, of the old one: streams that read
    the table know it and don't take it for new. Each file is replaced at once, so a
    stopped run leaves every file either as it was or done.
    """
    gone = F.coalesce(F.col("source_file").isin(withdrawn), F.lit(False))
    found = spark.read.schema("source_file string").option("recursiveFileLookup", "true").parquet(table)
    affected = [unquote(r[0]) for r in found.where(gone).select("_metadata.file_path").distinct().collect()]
    if not affected:
        return
    rows = spark.read.option("recursiveFileLookup", "true").parquet(*affected)
    numbers = spark.createDataFrame(list(enumerate(affected)), "number int, file string")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    kept = rows.withColumn("file", path).where(~gone).join(F.broadcast(numbers), "file").drop("file")
    kept.repartition("number").write.mode("overwrite").partitionBy("number").parquet(staging)
    # For files of which nothing is left.
    rows.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{staging}-empty")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, folder = _fs_path(spark, staging)
    part = lambda path: next(s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-"))
    empty = part(_fs_path(spark, f"{staging}-empty")[1])
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    for number, file in enumerate(affected):
        source = _fs_path(spark, f"{staging}/number={number}")[1]
        if fs.exists(source):
            source = part(source)
        else:
            source = _fs_path(spark, f"{staging}-empty/{number}.parquet")[1]
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, empty, fs, source, False, True, conf)
        files.rename(source, _fs_path(spark, file)[1], overwrite)
