"""Model rollout: train, choose, register and put a new risk model into use.

A release is a model version with its review threshold, the risk scores of all
county-days and the county risks, each under the release's own folder. It is in use
once its record is written, which is the last step. A run that fails before
leaves the earlier release, scores and rankings in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.operators import history
from countyrisk.operators.scoring import risk_scores
from countyrisk.operators.summaries import county_rankings
from countyrisk.plans.daily import store_county_days
from countyrisk.plans.training import train_risk_models
from countyrisk.session import new_run_dir, workspace_dir
from countyrisk.sources.sinks import overwrite_table
from countyrisk.streaming.pipeline import table_exists

_RECORD = "version int, model_uri string, high_risk_threshold double, folder string"


@dataclass(frozen=True)
class Release:
    """A model version and the tables that it scored."""

    version: int
    model_uri: str
    high_risk_threshold: float
    folder: str

    def risk_scores(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/risk_scores")

    def county_risks(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/county_risks")


def releases(spark: SparkSession, registry: str) -> list[Release]:
    """All releases, oldest first; the last one is in use."""
    if not table_exists(spark, f"{registry}/releases"):
        return []
    rows = spark.read.schema(_RECORD).json(f"{registry}/releases").where("version IS NOT NULL").collect()
    return sorted((Release(**r.asDict()) for r in rows), key=lambda r: r.version)


def county_risks(scores: DataFrame) -> DataFrame:
    """Each county's summary of the risk scores, with its high-risk days and newest forecast."""
    key = ["state", "fips_code", "county"]
    latest = scores.groupBy(*key).agg(
        F.count_if(F.col("high_risk_flag") == 1).alias("high_risk_days"),
        F.max("event_date").alias("latest_event_date"),
        F.max_by("risk_probability", "event_date").alias("latest_risk_probability"),
        F.first("model_uri").alias("model_uri"),
    )
    return county_rankings(scores).drop("avg_customers_out").join(latest, key)


def roll_out_model(spark: SparkSession, days: DataFrame, run_dir: str, registry: str) -> Release:
    """Train the candidates on county-days, score all of them with the winner, and release it."""
    outcome = train_risk_models(spark, days, run_dir)
    scores = risk_scores(history.scoring_features(days), outcome.winner_model_path, "true", outcome.selected_threshold)
    overwrite_table(county_risks(overwrite_table(scores, f"{run_dir}/risk_scores")), f"{run_dir}/county_risks")
    earlier = releases(spark, registry)
    version = earlier[-1].version + 1 if earlier else 1
    release = Release(version, outcome.winner_model_path, outcome.selected_threshold, run_dir)
    record = spark.createDataFrame([(release.version, release.model_uri, release.high_risk_threshold, release.folder)], _RECORD)
    record.coalesce(1).write.mode("append").json(f"{registry}/releases")
    return release


def model_rollout_job(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """Every county's risk under a newly trained and released model."""
    run_dir = new_run_dir(spark, "release")
    days = store_county_days(spark, tables_dir, f"{run_dir}/county_days")
    return roll_out_model(spark, days, run_dir, registry or f"{workspace_dir(spark)}/model_registry").county_risks(spark)
