"""Bucketed global ranking and the hash-stratified split."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyrisk.operators import splits
from countyrisk.operators.ordering import global_rank
from countyrisk.schema import TARGET


def test_global_rank_matches_sql_rank(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3000):
        r = None if rng.random() < 0.05 else float(rng.integers(0, 40)) / 40
        w = None if rng.random() < 0.05 else int(rng.integers(0, 5))
        rows.append((i, r, w))
    df = spark.createDataFrame(rows, "id long, risk double, worst long")
    got = global_rank(df.withColumn("k", -F.col("risk")), "k", ["worst"], buckets=16)
    got = dict(got.select("id", "rank").collect())
    pdf = pd.DataFrame(rows, columns=["id", "risk", "worst"])
    key_r = pdf["risk"].fillna(-np.inf)
    key_w = pdf["worst"].fillna(-np.inf)
    for i in range(0, 3000, 97):
        r, w = key_r[i], key_w[i]
        ahead = ((key_r > r) | ((key_r == r) & (key_w > w))).sum()
        assert got[i] == 1 + ahead


@pytest.fixture()
def labelled(spark):
    rows = [(f"2024-01-{(i % 28) + 1:02d}", f"{i:05d}", "S", "C", int(i % 5 == 0)) for i in range(2000)]
    return spark.createDataFrame(rows, "event_date string, fips_code string, state string, county string, next_day_major_outage int").withColumn(
        "event_date", F.to_date("event_date")
    )


def test_stratified_split_exact_and_partition_free(labelled):
    first = splits.stratified_holdout_split(labelled)
    counts = {(r[0], r[1]): r[2] for r in first.groupBy(TARGET, "split").count().collect()}
    n1 = sum(1 for i in range(2000) if i % 5 == 0)
    n0 = 2000 - n1
    assert counts[(1, "test")] == max(1, round(0.2 * n1))
    assert counts[(0, "test")] == max(1, round(0.2 * n0))
    again = splits.stratified_holdout_split(labelled.repartition(13))
    a = set(r[0] for r in first.where("split = 'test'").select("fips_code").collect())
    b = set(r[0] for r in again.where("split = 'test'").select("fips_code").collect())
    assert a == b


def test_stratified_split_needs_two_per_class(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "1", "S", "C", 1), ("2024-01-02", "2", "S", "C", 0), ("2024-01-03", "3", "S", "C", 0)],
        "event_date string, fips_code string, state string, county string, next_day_major_outage int",
    )
    with pytest.raises(ValueError, match="at least 2 rows of class 1"):
        splits.stratified_holdout_split(df)


def test_time_split_and_coverage(labelled):
    cutoff = splits.time_cutoff(labelled)
    assert str(cutoff) == "2024-01-23"
    split = splits.time_holdout_split(labelled, cutoff)
    cov = {r["split"]: r for r in splits.split_class_coverage(split).collect()}
    assert cov["train"]["classes"] == 2 and cov["test"]["classes"] == 2
    assert not cov["train"]["fallback_needed"]
    dist = {(r["split"], r[TARGET]): r["rows"] for r in splits.class_distribution(split).collect()}
    assert len(dist) == 6
    for c in (0, 1):
        assert dist[("all", c)] == dist[("train", c)] + dist[("test", c)]
    weights = {r[TARGET]: r for r in splits.class_weights(split.where("split = 'train'")).collect()}
    n = weights[0]["rows"] + weights[1]["rows"]
    assert weights[0]["rows"] * weights[0]["weight"] + weights[1]["rows"] * weights[1]["weight"] == pytest.approx(n)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(2, 300), st.integers(2, 300), st.integers(1, 9))
def test_stratified_quotas_for_any_class_sizes(spark, n0, n1, parts):
    rows = [(f"2024-01-{(i % 28) + 1:02d}", f"{i:05d}", "S", "C", 0) for i in range(n0)]
    rows += [(f"2024-02-{(i % 28) + 1:02d}", f"{i:05d}", "S", "C", 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "event_date string, fips_code string, state string, county string, next_day_major_outage int")
    out = splits.stratified_holdout_split(df.repartition(parts))
    counts = {(r[0], r[1]): r[2] for r in out.groupBy(TARGET, "split").count().collect()}
    assert counts.get((0, "test"), 0) == max(1, round(0.2 * n0))
    assert counts.get((1, "test"), 0) == max(1, round(0.2 * n1))
    assert out.count() == n0 + n1


def test_global_rank_with_a_dominant_key(spark):
    rows = [(i, 0.5, 3) for i in range(1000)] + [(1000 + i, float(i % 50) / 50, i % 4) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, risk double, worst long")
    got = dict(global_rank(df.withColumn("k", -F.col("risk")), "k", ["worst"], buckets=8).select("id", "rank").collect())
    pdf = pd.DataFrame(rows, columns=["id", "risk", "worst"])
    for i in (0, 999, 1000, 1500, 2999):
        r, w = pdf["risk"][i], pdf["worst"][i]
        ahead = ((pdf["risk"] > r) | ((pdf["risk"] == r) & (pdf["worst"] > w))).sum()
        assert got[i] == 1 + ahead
    assert len({got[i] for i in range(1000)}) == 1
