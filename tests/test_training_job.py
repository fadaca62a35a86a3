"""The whole training job: what it stores, and that its parts agree with each other."""

from __future__ import annotations

import os

import pytest

from countyrisk.operators import metrics
from countyrisk.plans import training
from countyrisk.plans.daily import store_county_days
from countyrisk.schema import COUNTY_DAY_KEYS, FEATURE_SETS, MODEL_NAMES, REVIEW_THRESHOLDS

CANDIDATES = {(f, m) for f in FEATURE_SETS for m in MODEL_NAMES}


@pytest.fixture(scope="module")
def outcome(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("training"))
    days = store_county_days(spark, small_tables, f"{folder}/days")
    return training.train_risk_models(spark, days, f"{folder}/run")


def test_leaderboard_agrees_with_the_stored_predictions(spark, outcome):
    board = outcome.leaderboard.collect()
    assert {(r["feature_set"], r["model_name"]) for r in board} == CANDIDATES and len(board) == 4
    assert [r["best_threshold_f1"] for r in board] == sorted((r["best_threshold_f1"] for r in board), reverse=True)
    again = {r["run_id"]: r for r in metrics.model_leaderboard(spark.read.parquet(f"{outcome.run_dir}/predictions")).collect()}
    for r in board:
        assert r["best_threshold"] in REVIEW_THRESHOLDS
        for name in ("roc_auc", "average_precision", "f1", "precision", "recall", "best_threshold_f1"):
            assert 0 <= r[name] <= 1 and r[name] == pytest.approx(again[r["run_id"]][name])


def test_run_records_threshold_tables_and_winner(spark, outcome):
    records = spark.read.parquet(f"{outcome.run_dir}/run_results")
    assert {(r["feature_set"], r["model_name"]) for r in records.collect()} == CANDIDATES
    tables = spark.read.option("header", "true").csv(f"{outcome.run_dir}/threshold_metrics")
    assert {(r["feature_set"], r["model_name"], r["count"]) for r in tables.groupBy("feature_set", "model_name").count().collect()} == {
        (f, m, len(REVIEW_THRESHOLDS)) for f, m in CANDIDATES
    }
    winner = outcome.winner.first()
    assert outcome.winner_model_path.endswith(winner["best_model_run_id"])
    assert outcome.selected_threshold == outcome.leaderboard.first()["best_threshold"]
    assert spark.read.parquet(f"{outcome.run_dir}/classification_report").count() > 0
    assert spark.read.parquet(f"{outcome.run_dir}/confusion_matrix").count() == 4


def test_candidates_have_the_forests_fitted_alone(spark, small_tables):
    keys = ["feature_set", *COUNTY_DAY_KEYS]
    alone = training.fit_forest_risk_job(spark, small_tables).select(*keys, "risk_probability")
    together = training.compare_candidates_job(spark, small_tables).where("model_name = 'random_forest'").select(*keys, "risk_probability")
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))
    assert together.count() > 0


def test_large_inputs_get_larger_partitions_before_more():
    assert [training.fit_partitions(n) for n in (0, 5_000, 5_001, 120_000)] == [1, 1, 2, 24]
    assert training.fit_partitions(3_000_000) == 24
    assert training.fit_partitions(18_000_000) == 72


def test_forests_in_parts_get_few_partitions_and_share_the_cores():
    assert [training.part_partitions(n) for n in (600_000, 4_000_000, 30_000_000)] == [4, 4, 30]
    assert [training.parts_at_once(12, n) for n in (4, 5, 30)] == [4, 3, 1]
