"""Published summaries and dashboard queries over county-days and scores.

Stored summaries are rewritten in full on every refresh (they are small:
one row per state or county). Dashboard queries read the county rankings,
which depend only on county-days except for the mean risk probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.operators import storms, summaries
from countyrisk.operators.cleaning import clean_provider_lines
from countyrisk.operators.history import scoring_features
from countyrisk.operators.scoring import risk_scores
from countyrisk.plans.daily import county_days
from countyrisk.schema import MAJOR_OUTAGE_THRESHOLD
from countyrisk.session import new_run_dir
from countyrisk.sources import tables
from countyrisk.sources.sinks import overwrite_table


def _store(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    # A folder of its own for each run, so a later run never replaces a result still in use.
    return overwrite_table(df, f"{output_dir or new_run_dir(spark, 'tables')}/{name}")


def state_summary_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored per-state summary of county-days."""
    return _store(spark, summaries.state_summary(county_days(spark, tables_dir)), "gold_state_summary", output_dir)


def state_summary_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State summary with an approximate distinct county count."""
    return summaries.state_summary_approx(county_days(spark, tables_dir))


def state_year_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-year summaries beside the share of customers covered."""
    return summaries.state_year_coverage(
        county_days(spark, tables_dir), tables.coverage_history(spark, tables_dir)
    )


def monthly_state_major_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly major-outage trend per state."""
    return summaries.monthly_state_major_rate(county_days(spark, tables_dir))


def total_records_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals of the county-day rollup."""
    return summaries.total_records_processed(county_days(spark, tables_dir))


def major_outage_rate_over_time_job(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Dashboard trend of the major-outage share per day or month."""
    return summaries.major_outage_rate_over_time(county_days(spark, tables_dir), grain)


def scores_for(days: DataFrame, model_uri: str | None = None, enable_scoring: str | None = None) -> DataFrame:
    """Risk score rows of county-days; disabled unless a model is switched on."""
    return risk_scores(scoring_features(days), model_uri, enable_scoring)


def county_rankings_from_scores(
    spark: SparkSession, scores: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Store the per-county summary of a risk score table and return it."""
    return _store(spark, summaries.county_rankings(scores), "gold_county_rankings", output_dir)


def county_rankings_job(
    spark: SparkSession,
    tables_dir: str,
    model_uri: str | None = None,
    enable_scoring: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stored per-county summary of the risk score table."""
    scores = scores_for(county_days(spark, tables_dir), model_uri, enable_scoring)
    return county_rankings_from_scores(spark, scores, output_dir)


def top_counties_by_severity_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Dashboard top counties by worst observed outage."""
    rankings = summaries.county_rankings(scores_for(county_days(spark, tables_dir)))
    return summaries.top_counties_by_severity(rankings, k)


def major_outage_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storm spells: runs of consecutive major-outage days per county."""
    return summaries.major_outage_spells(county_days(spark, tables_dir))


def provider_county_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each utility's share of a county-day's customers out in the per-utility feed."""
    return summaries.provider_county_share(clean_provider_lines(tables.provider_readings(spark, tables_dir)))


def storm_footprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each storm caused major outages, from the per-utility feed's coordinates."""
    readings = clean_provider_lines(tables.provider_readings(spark, tables_dir))
    # Few readings are this large; stored once, since the storms are found in several steps.
    large = readings.where(f"customers_out >= {MAJOR_OUTAGE_THRESHOLD}").select("event_timestamp", "latitude", "longitude", "customers_out")
    return storms.storm_footprints(overwrite_table(large, new_run_dir(spark, "large-outages")))
