"""Scoring: the class-1 guard, thresholds, and the scored and disabled tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countyrisk.operators import history
from countyrisk.operators.scoring import (
    parse_threshold,
    positive_class_probability,
    risk_scores,
    scoring_enabled,
    stated_class_probability,
)
from countyrisk.plans.daily import county_days


def _probs(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "p array<double>")


def test_guard_takes_class_one(spark):
    df = _probs(spark, [[0.25, 0.75], [1.0, 0.0]])
    got = [r[0] for r in df.select(positive_class_probability(F.col("p"), is_vector=False)).collect()]
    assert got == [0.75, 0.0]
    reordered = [r[0] for r in df.select(positive_class_probability(F.col("p"), classes=[1, 0], is_vector=False)).collect()]
    assert reordered == [0.25, 1.0]
    no_one = [r[0] for r in df.select(positive_class_probability(F.col("p"), classes=["a", "b"], is_vector=False)).collect()]
    assert no_one == [0.75, 0.0]


@pytest.mark.parametrize("bad", [[1.0], [-0.2, 1.2], [float("nan"), float("nan")]])
def test_guard_rejects_invalid_output(spark, bad):
    df = _probs(spark, [[0.5, 0.5], bad])
    with pytest.raises(Exception, match="binary class probabilities|outside"):
        df.select(positive_class_probability(F.col("p"), is_vector=False)).collect()


def test_guard_skips_masked_rows(spark):
    df = spark.createDataFrame([([0.5, 0.5], False), ([float("nan"), float("nan")], True)], "p array<double>, m boolean")
    got = [r[0] for r in df.select(positive_class_probability(F.col("p"), mask=F.col("m"), is_vector=False)).collect()]
    assert got == [0.5, None]


def test_threshold_text_and_switch():
    assert parse_threshold("0.55") == 0.55
    assert parse_threshold("not a number") == 0.70
    assert parse_threshold(None) == 0.70
    assert parse_threshold("nan") == 0.70
    assert scoring_enabled("TRUE", "/models/x") and scoring_enabled(" true ", "/m")
    assert not scoring_enabled("yes", "/m") and not scoring_enabled("true", "") and not scoring_enabled(None, "/m")


def test_model_without_probabilities_fails(spark, small_tables, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    days = county_days(spark, small_tables)
    features = history.scoring_features(days)
    assembler_only = Pipeline(stages=[VectorAssembler(inputCols=["max_customers_out"], outputCol="v", handleInvalid="keep")])
    path = f"{scratch}/no_proba"
    assembler_only.fit(features).write().overwrite().save(path)
    with pytest.raises(ValueError, match="no class probabilities"):
        risk_scores(features, path, "true")


def test_stored_outputs_give_class_one_or_a_problem(spark):
    rows = [
        (1, [0, 1], [0.25, 0.75]),
        (2, [1, 0], [0.25, 0.75]),
        (3, [0, 1, 2], [0.5, 0.25, 0.25]),
        (4, [0, 2], [0.25, 0.75]),
        (5, None, [0.25, 0.75]),
        (6, [0, 1], None),
        (7, [1], [1.0]),
        (8, [0, 1], [0.0, float("nan")]),
        (9, [1, 0], [1.5, -0.5]),
        (10, [0, 2, 1], [0.5, 0.5]),
    ]
    outputs = spark.createDataFrame(rows, "id int, classes array<int>, probabilities array<double>")
    found = outputs.select("id", stated_class_probability(F.col("classes"), F.col("probabilities")).alias("p")).select("id", "p.*")
    binary, invalid, missing = "no binary class probabilities", "probability outside [0, 1]", "no value for the class"
    assert sorted(map(tuple, found.collect())) == [
        (1, 0.75, None), (2, 0.25, None), (3, 0.25, None), (4, 0.75, None), (5, 0.75, None),
        (6, None, binary), (7, None, binary), (8, None, invalid), (9, None, invalid), (10, None, missing),
    ]
