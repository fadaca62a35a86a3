"""Physical plan shapes that keep the jobs scalable."""

from __future__ import annotations

from countyrisk.operators import history
from countyrisk.operators.county_codes import distinct_reports
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.plans.daily import cleaned_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_cleaning_is_one_narrow_stage(spark, small_tables):
    plan = _plan(cleaned_readings(spark, small_tables))
    assert plan.count("Exchange") == 0
    assert _no_python(plan)
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rollup_shuffles_once_after_partial_aggregation(spark, small_tables):
    plan = _plan(county_day_rollup(cleaned_readings(spark, small_tables)))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_history_features_share_one_window(spark, small_tables):
    plan = _plan(history.scoring_features(county_day_rollup(cleaned_readings(spark, small_tables))))
    assert plan.count("Exchange") == 2
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window")]
    assert len(windows) == 1, windows
    assert _no_python(plan)


def _below_first_shuffle(plan: str) -> str:
    return plan[plan.rindex("Exchange") :]


def test_reports_are_dealt_out_before_they_are_compared(spark, small_tables):
    plan = _plan(distinct_reports(cleaned_readings(spark, small_tables)))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in _below_first_shuffle(plan)
