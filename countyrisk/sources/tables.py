"""Batch scans of the stored tables.

Each raw table is one Parquet dataset under a tables folder. Scans select
only the columns a job needs, so Parquet column pruning and filter pushdown
apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.session import use_utc

OUTAGE_READINGS = "outage_readings"
PROVIDER_READINGS = "provider_readings"
COVERAGE_HISTORY = "coverage_history"
HOLDOUT_PREDICTIONS = "holdout_predictions"
MODEL_OUTPUTS = "model_outputs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Snapshot of one stored table; the session reads and shows times in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def outage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the county outage feed, one row per CSV line."""
    return read_table(spark, tables_dir, OUTAGE_READINGS)


def provider_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the per-utility feed, with its own column names."""
    return read_table(spark, tables_dir, PROVIDER_READINGS)


def coverage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each state's customers that the feeds cover, per year."""
    return read_table(spark, tables_dir, COVERAGE_HISTORY)


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored held-out predictions of candidate models."""
    return read_table(spark, tables_dir, HOLDOUT_PREDICTIONS)


def model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities as saved models returned them, before any check."""
    return read_table(spark, tables_dir, MODEL_OUTPUTS)
