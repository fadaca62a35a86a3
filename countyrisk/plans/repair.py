"""Jobs on readings whose county codes and names are repaired first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.operators import county_codes, disturbances, state_thresholds
from countyrisk.plans.daily import cleaned_readings
from countyrisk.session import new_run_dir
from countyrisk.sources import tables
from countyrisk.sources.sinks import overwrite_table


def repaired_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings under their repaired county code.

    All readings with a code are stored in one pass over the raw tables, with a mark on
    those that can't be repaired. These are then also kept apart, unchanged, in the run's
    ``quarantine`` table. The mark is a plain column: a folder for each of its values would
    make every task sort all of its readings.
    """
    readings = cleaned_readings(spark, tables_dir).where(F.col("fips_code").isNotNull())
    code = county_codes.repaired_code(F.col("fips_code"))
    marked = readings.withColumn("quarantined", code.isNull()).withColumn("fips_code", F.coalesce(code, "fips_code"))
    run_dir = new_run_dir(spark, "repaired-readings")
    stored = overwrite_table(marked, f"{run_dir}/readings")
    overwrite_table(stored.where("quarantined").drop("quarantined"), f"{run_dir}/quarantine")
    return stored.where(~F.col("quarantined")).drop("quarantined")


def repaired_county_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-days with one history per county, however its code and name were delivered."""
    return county_codes.repaired_county_days(repaired_readings(spark, tables_dir))


def state_outage_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability of states and years: hours without power per covered customer."""
    return county_codes.state_outage_hours(repaired_readings(spark, tables_dir), tables.coverage_history(spark, tables_dir))


def state_disturbances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-wide disturbances of reportable size, to set beside the officially reported ones."""
    return disturbances.state_disturbances(repaired_readings(spark, tables_dir), tables.coverage_history(spark, tables_dir))


def state_major_thresholds_job(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None, summaries_dir: str | None = None
) -> DataFrame:
    """Major-outage threshold of each state for the months from ``first`` to ``last``.

    The monthly summaries are stored under ``summaries_dir``, a fresh folder by default. For
    other periods pass the table stored there to ``state_thresholds.state_major_thresholds``.
    """
    summaries = state_thresholds.monthly_summaries(repaired_county_days_job(spark, tables_dir))
    stored = overwrite_table(summaries, summaries_dir or new_run_dir(spark, "monthly-maxima"))
    return state_thresholds.state_major_thresholds(stored, first, last)
