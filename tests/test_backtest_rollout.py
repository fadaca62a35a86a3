"""Backtest windows and metrics, and releases that a failed run leaves in use."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countyrisk.operators import metrics
from countyrisk.plans import rollout
from countyrisk.plans.daily import store_county_days
from countyrisk.schema import COUNTY_DAY_KEYS


@pytest.fixture(scope="module")
def days(spark, small_tables, tmp_path_factory):
    return store_county_days(spark, small_tables, str(tmp_path_factory.mktemp("days") / "days"))


def test_a_failed_rollout_leaves_the_release_in_use(spark, days, tmp_path, monkeypatch):
    registry = str(tmp_path / "registry")
    first = rollout.roll_out_model(spark, days, str(tmp_path / "one"), registry)
    risks, scores = first.county_risks(spark), first.risk_scores(spark)
    assert rollout.releases(spark, registry) == [first] and scores.count() == days.count()
    assert risks.agg(F.sum("observed_days"), F.sum("high_risk_days")).first() == scores.agg(F.count("*"), F.sum("high_risk_flag")).first()
    flagged = (F.col("risk_probability") >= first.high_risk_threshold).cast("int")
    assert scores.where(~F.col("high_risk_flag").eqNullSafe(flagged)).count() == 0
    newest = scores.join(risks.select(*COUNTY_DAY_KEYS[1:], F.col("latest_event_date").alias("event_date"), "latest_risk_probability"), COUNTY_DAY_KEYS)
    assert newest.count() == risks.count() == newest.where("risk_probability <=> latest_risk_probability").count()

    def fails(scores):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(rollout, "county_risks", fails)
        with pytest.raises(OSError):
            rollout.roll_out_model(spark, days, str(tmp_path / "two"), registry)
    assert rollout.releases(spark, registry) == [first] and first.county_risks(spark).count() == risks.count()
