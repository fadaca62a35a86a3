"""One refresh of the outage tables, run whenever raw files land.

The streaming steps take only what is new since the last refresh; the
published tables (risk scores, state summary, county rankings) are then
rebuilt from the county-day table. They are rebuilt only when the
county-day table or the scoring settings changed since they were last
published, which is recorded in a small marker table written after the
publish. A refresh stopped midway leaves the marker behind, so the next
refresh republishes; a refresh with nothing new changes no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.operators.history import scoring_features
from countyrisk.operators.scoring import parse_threshold, risk_scores, scoring_enabled
from countyrisk.operators.summaries import county_rankings, state_summary
from countyrisk.schema import COUNTY_DAY_SCHEMA, HIGH_RISK_THRESHOLD, MAJOR_OUTAGE_THRESHOLD
from countyrisk.session import use_utc
from countyrisk.sources.sinks import overwrite_table
from countyrisk.streaming.pipeline import (
    PipelinePaths,
    clean_outage_stream,
    clean_provider_stream,
    ensure_folders,
    has_files,
    ingest_raw_outages,
    latest_commit,
    read_county_days,
    table_exists,
    update_county_days,
)


def _marker_path(paths: PipelinePaths) -> str:
    return f"{paths.warehouse}/tables/_published"


def _threshold_path(paths: PipelinePaths) -> str:
    return f"{paths.warehouse}/tables/_major_threshold"


def _read_marker(spark: SparkSession, path: str) -> str | None:
    """The text a marker table holds; None when it is missing, empty or half-written."""
    if not table_exists(spark, path):
        return None
    row = spark.read.schema("state string").json(path).where("state IS NOT NULL").first()
    return row[0] if row else None


def _write_marker(spark: SparkSession, path: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").json(path)


def _hold_threshold(spark: SparkSession, paths: PipelinePaths, major_threshold: int | None) -> int:
    """The threshold in force; another one than the stored county-days were flagged with is refused."""
    recorded = _read_marker(spark, _threshold_path(paths))
    if recorded is None:
        recorded = str(major_threshold or MAJOR_OUTAGE_THRESHOLD)
        _write_marker(spark, _threshold_path(paths), recorded)
    elif major_threshold is not None and recorded != str(major_threshold):
        raise ValueError(
            f"The stored county-days use a major-outage threshold of {recorded}, not {major_threshold}; "
            "change_major_threshold brings every stored table in line with another one."
        )
    return int(recorded)


def _unfinished_path(paths: PipelinePaths) -> str:
    return f"{paths.warehouse}/tables/_unfinished_revision"


def publish(
    spark: SparkSession,
    paths: PipelinePaths,
    model_uri: str | None,
    enable_scoring: str | None,
    high_risk_threshold: str | float | None,
) -> None:
    """Rebuild risk scores, state summary and county rankings from county-days."""
    days = read_county_days(spark, paths)
    scores = risk_scores(scoring_features(days), model_uri, enable_scoring, high_risk_threshold)
    stored_scores = overwrite_table(scores, paths.risk_scores)
    overwrite_table(state_summary(days), paths.state_summary)
    overwrite_table(county_rankings(stored_scores), paths.county_rankings)


def publish_if_changed(
    spark: SparkSession,
    paths: PipelinePaths,
    model_uri: str | None,
    enable_scoring: str | None,
    high_risk_threshold: str | float | None,
    revised: bool = False,
) -> None:
    """Publish if county-days or settings changed since the last time, or if county-days were ``revised``."""
    enabled = scoring_enabled(enable_scoring, model_uri)
    state = "|".join(
        [
            str(latest_commit(spark, paths.checkpoint("county_days"))),
            str(model_uri) if enabled else "disabled",
            repr(parse_threshold(high_risk_threshold)),
        ]
    )
    if revised or state != _read_marker(spark, _marker_path(paths)):
        publish(spark, paths, model_uri, enable_scoring, high_risk_threshold)
        _write_marker(spark, _marker_path(paths), state)


def refresh(
    spark: SparkSession,
    paths: PipelinePaths,
    model_uri: str | None = None,
    enable_scoring: str | None = None,
    high_risk_threshold: str | float | None = HIGH_RISK_THRESHOLD,
    major_threshold: int | None = None,
) -> DataFrame:
    """Run every step of one refresh and return the county-day table.

    The first refresh fixes the major-outage threshold; later ones keep it.
    """
    use_utc(spark)
    ensure_folders(spark, paths)
    threshold = _hold_threshold(spark, paths, major_threshold)
    unfinished = _read_marker(spark, _unfinished_path(paths))
    if unfinished:
        raise RuntimeError(f"A revision of the stored tables was stopped; run it again first: {unfinished}")
    if has_files(spark, paths.outage_source):
        ingest_raw_outages(spark, paths)
    clean_outage_stream(spark, paths)
    if has_files(spark, paths.provider_source):
        clean_provider_stream(spark, paths)
    update_county_days(spark, paths, threshold)

    if not table_exists(spark, paths.county_days):
        return spark.createDataFrame([], COUNTY_DAY_SCHEMA)
    publish_if_changed(spark, paths, model_uri, enable_scoring, high_risk_threshold)
    return read_county_days(spark, paths)
