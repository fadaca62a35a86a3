"""Batch jobs from the raw feeds to county-days and their features.

Every job reads the stored raw tables under ``tables_dir``, cleans both
feeds with the same expressions the streaming pipeline uses, rolls them up
and derives what it needs. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.operators import history
from countyrisk.operators.cleaning import cleaned_both_feeds
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.operators.scoring import score_disabled
from countyrisk.schema import COUNTY_DAY_KEYS, MAJOR_OUTAGE_THRESHOLD
from countyrisk.session import use_utc, workspace_dir
from countyrisk.sources import tables
from countyrisk.sources.sinks import overwrite_table


def cleaned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings of both feeds, read from the stored raw tables."""
    use_utc(spark)
    return cleaned_both_feeds(
        tables.outage_readings(spark, tables_dir), tables.provider_readings(spark, tables_dir)
    )


def county_days(spark: SparkSession, tables_dir: str, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """County-day measures and flags over every line of both feeds."""
    return county_day_rollup(cleaned_readings(spark, tables_dir), threshold)


def county_day_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per county-day with counts, mean, maximum and total customers
    out, mean coordinates and the major-outage flag."""
    return county_days(spark, tables_dir)


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and Monday-based weekday of each county-day."""
    days = county_days(spark, tables_dir)
    return days.select(*COUNTY_DAY_KEYS, *history.calendar_columns())


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county-day with its county's previous observed day's measures."""
    days = county_days(spark, tables_dir)
    return days.select(*COUNTY_DAY_KEYS, *history.lag_columns(history.county_order()))


def rolling_3_day_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History over each county's up to 3 previous observed days."""
    days = county_days(spark, tables_dir)
    return days.select(*COUNTY_DAY_KEYS, *history.rolling_columns(history.county_order(), 3))


def rolling_7_day_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History over each county's up to 7 previous observed days."""
    days = county_days(spark, tables_dir)
    return days.select(*COUNTY_DAY_KEYS, *history.rolling_columns(history.county_order(), 7))


def observation_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days since each county's previous observed day."""
    days = county_days(spark, tables_dir)
    return days.select(*COUNTY_DAY_KEYS, history.gap_column(history.county_order()))


def scoring_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 scoring features of every county-day, history zero-filled."""
    return history.scoring_features(county_days(spark, tables_dir))


def complete_case_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-days with every day measure and the flag present."""
    return history.complete_case_days(county_days(spark, tables_dir))


def next_day_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete county-days labelled with the next observed day's flag."""
    return history.next_day_labels(history.complete_case_days(county_days(spark, tables_dir)))


def training_set_temporal_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows with all 18 features."""
    return history.training_set(county_days(spark, tables_dir), "temporal_history")


def training_set_outage_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows with the four day measures only."""
    return history.training_set(county_days(spark, tables_dir), "outage_only")


def disabled_scores(days: DataFrame) -> DataFrame:
    """Risk score rows without a model (used by reports on county-days only)."""
    return score_disabled(history.scoring_features(days))


def store_county_days(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the batch county-days once and return the stored table.

    Feature, report and training operators can then start from the stored
    rows instead of re-reading and re-cleaning the raw feeds each time.
    """
    target = path or f"{workspace_dir(spark)}/tables/county_days"
    return overwrite_table(county_days(spark, tables_dir), target)
