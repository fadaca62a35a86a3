"""Evaluation metrics against worked figures and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countyrisk.operators import metrics

SCHEMA = "run_id string, feature_set string, model_name string, risk_probability double, next_day_major_outage int"
WORKED = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.4, 1), (0.3, 0), (0.3, 0), (0.1, 0)]


def _preds(spark, pairs, run="r1", fs="outage_only", model="random_forest"):
    return spark.createDataFrame([(run, fs, model, float(p), int(y)) for p, y in pairs], SCHEMA)


def _brute_auc(pairs):
    pos = np.array([p for p, y in pairs if y == 1])
    neg = np.array([p for p, y in pairs if y == 0])
    if len(pos) == 0 or len(neg) == 0:
        return None
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def _brute_ap(pairs):
    total = sum(y for _, y in pairs)
    if total == 0:
        return None
    ap, prev = 0.0, 0.0
    for t in sorted({p for p, _ in pairs}, reverse=True):
        flagged = [(p, y) for p, y in pairs if p >= t]
        tp = sum(y for _, y in flagged)
        recall = tp / total
        ap += (recall - prev) * tp / len(flagged)
        prev = recall
    return ap


def test_worked_example(spark):
    df = _preds(spark, WORKED)
    ranking = metrics.ranking_metrics(df).first()
    assert ranking["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert ranking["average_precision"] == pytest.approx(0.755556, abs=1e-6)
    sweep = {r["threshold"]: r for r in metrics.threshold_sweep(df).collect()}
    assert (sweep[0.4]["flagged_count"], sweep[0.4]["true_positives"], sweep[0.4]["false_positives"]) == (5, 3, 2)
    assert sweep[0.4]["f1"] == pytest.approx(0.75)
    assert sweep[0.95]["flagged_count"] == 0 and sweep[0.95]["f1"] == 0.0
    best = metrics.best_threshold(metrics.threshold_sweep(df)).first()
    assert best["threshold"] == 0.4
    d = metrics.default_threshold_metrics(df).first()
    assert (d["true_negatives"], d["false_positives"], d["false_negatives"], d["true_positives"]) == (4, 1, 1, 2)
    report = {r["row_label"]: r for r in metrics.classification_report(df).collect()}
    assert report["accuracy"]["precision"] == pytest.approx(0.75)
    assert report["macro avg"]["f1_score"] == pytest.approx(0.733333, abs=1e-6)
    assert report["Major Outage"]["support"] == 3.0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]) | st.floats(0, 1), st.integers(0, 1)),
        min_size=1,
        max_size=60,
    )
)
def test_exact_metrics_match_brute_force(spark, pairs):
    df = _preds(spark, pairs)
    row = metrics.ranking_metrics(df).first()
    want_auc, want_ap = _brute_auc(pairs), _brute_ap(pairs)
    assert (row["roc_auc"] is None) == (want_auc is None)
    if want_auc is not None:
        assert row["roc_auc"] == pytest.approx(want_auc, abs=1e-12)
    assert (row["average_precision"] is None) == (want_ap is None)
    if want_ap is not None:
        assert row["average_precision"] == pytest.approx(want_ap, abs=1e-12)
    sweep = metrics.threshold_sweep(df).orderBy("threshold").collect()
    flagged = [r["flagged_count"] for r in sweep]
    assert flagged == sorted(flagged, reverse=True)
    cm = metrics.confusion_matrix(df.withColumnRenamed("run_id", "run_id")).collect()
    assert sum(r["rows"] for r in cm) == len(pairs)


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(3)
    pairs = []
    for _ in range(4000):
        y = int(rng.random() < 0.3)
        pairs.append((float(np.clip(rng.normal(0.55 if y else 0.4, 0.15), 0, 1)), y))
    df = _preds(spark, pairs)
    exact = metrics.roc_auc(df).first()["roc_auc"]
    approx = metrics.binned_roc_auc(df).first()["roc_auc_approx"]
    assert abs(approx - exact) <= 0.01 * exact


def test_leaderboard_order_and_winner_tie_break(spark):
    a = _preds(spark, WORKED, run="a", fs="temporal_history", model="random_forest")
    b = _preds(spark, WORKED, run="b", fs="outage_only", model="logistic_regression")
    board = metrics.model_leaderboard(a.unionByName(b))
    assert [r["run_id"] for r in board.collect()] == ["b", "a"]
    assert metrics.best_model(board).first()["best_model_run_id"] == "b"
