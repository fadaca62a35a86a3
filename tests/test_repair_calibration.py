"""Repaired county codes, outage hours per customer and calibrated probabilities, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from countyrisk.operators import calibration, county_codes
from countyrisk.plans import evaluation, repair
from countyrisk.plans.daily import cleaned_readings

READING = (
    "event_timestamp timestamp, event_date date, fips_code string, state string, county string, customers_out bigint, "
    "latitude double, longitude double, utility string"
)


def _reading(hour, code, state, county, out, utility=None):
    return (dt.datetime(2021, 3, 1 + hour // 24, hour % 24), dt.date(2021, 3, 1 + hour // 24), code, state, county, out, None, None, utility)


def test_codes_get_their_zeros_back(spark):
    texts = [" 1001", "1001 ", "01001", "7", "\t01001", "010011", "1a01", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in frame.orderBy("i").select(county_codes.repaired_code(F.col("t"))).collect()]
    assert got == ["01001", "01001", "01001", "00007", None, None, None, None, None]


def test_spellings_share_one_county_day(spark):
    rows = [
        _reading(0, "01001", "ALABAMA", "Autauga", 10),
        _reading(1, "01001", "ALABAMA", "Autauga", 6000),
        _reading(2, "01001", "AL", "Autauga", None),
        _reading(0, "01003", "B", "X", 1),
        _reading(1, "01003", "A", "Y", 2),
        _reading(2, "01003", "A", "X", 3),
    ]
    days = county_codes.repaired_county_days(spark.createDataFrame(rows, READING)).orderBy("fips_code").collect()
    assert [(d["state"], d["county"], d["outage_observations"], d["max_customers_out"], d["major_outage"]) for d in days] == [
        ("ALABAMA", "Autauga", 3, 6000, 1),
        ("A", "X", 3, 3, 0),
    ]


def test_outage_hours_count_a_report_once(spark):
    rows = [
        _reading(0, "01001", "ALABAMA", "Autauga", 8),
        _reading(0, "01001", "ALABAMA", "autauga", 8),
        _reading(0, "01001", "ALABAMA", "Autauga", 8, "Utility"),
        _reading(30, "01001", "ALABAMA", "Autauga", 16),
        _reading(31, "01001", "ALABAMA", "Autauga", None),
        _reading(1, "02001", "ALASKA", "Place", 0),
    ]
    coverage = spark.createDataFrame(
        [("Alabama", 2021, 50.0, 16), ("Alabama", 2020, 50.0, 16), ("Alaska", 2021, None, 5), ("Iowa", 2021, 0.0, 5)],
        "state string, year int, coverage_pct double, total_customers bigint",
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in county_codes.state_outage_hours(spark.createDataFrame(rows, READING), coverage).collect()}
    assert got == {
        ("Alabama", 2021): (8.0, 8.0, 1.0, dt.date(2021, 3, 1), 0.5),
        ("Alabama", 2020): (0.0, 8.0, 0.0, None, None),
        ("Alaska", 2021): (0.0, None, None, None, None),
        ("Iowa", 2021): (0.0, 0.0, None, None, None),
    }


def test_repair_loses_no_reading(spark, small_tables):
    read = cleaned_readings(spark, small_tables).where("fips_code IS NOT NULL")
    lost = read.where(county_codes.repaired_code(F.col("fips_code")).isNull()).count()
    days = repair.repaired_county_days_job(spark, small_tables)
    assert days.agg(F.sum("outage_observations")).first()[0] + lost == read.count()
    assert days.groupBy("event_date", "fips_code").count().where("count > 1").count() == 0
    hours = repair.state_outage_hours_job(spark, small_tables)
    assert hours.count() == 270 and hours.where("customer_hours_out > 0").count() > 0


def _isotonic(counts: list[tuple[int, int]]) -> list[float]:
    """The same function by its min-max formula: the largest of the least means."""
    rows, ones = (np.concatenate([[0], np.cumsum([c[i] for c in counts])]) for i in (0, 1))
    n = len(counts)
    return [
        max(min((ones[b] - ones[a]) / (rows[b] - rows[a]) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)
    ]


def test_calibration_matches_the_min_max_formula(spark):
    rng = np.random.default_rng(3)
    rows = [("small", p, label) for p, label in [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]]
    rows += [("odd", 0.5, None), ("odd", None, 1), ("odd", 1.0, 1), ("odd", 0.0, 1)]
    for p in rng.integers(0, 61, 800) / 60:
        rows.append(("large", float(p), int(rng.random() < p * p)))
    frame = spark.createDataFrame(rows, "run_id string, risk_probability double, next_day_major_outage int").repartition(5)
    counts = calibration.score_counts(frame)
    found = calibration.calibrate(counts, calibration.fit_calibration(counts)).orderBy("run_id", "risk_probability").collect()
    assert [r[4] for r in found if r[0] == "small"] == [0, 0.5, 0.5, 1]
    assert [r[4] for r in found if r[0] == "odd"] == [1, 1]
    large = [r for r in found if r[0] == "large"]
    assert [r[4] for r in large] == pytest.approx(_isotonic([(r[2], r[3]) for r in large]))


def test_calibration_keeps_the_number_of_outages(spark, small_tables):
    found = evaluation.calibrated_probabilities_job(spark, small_tables)
    totals = found.groupBy("run_id").agg(F.sum(F.col("rows") * F.col("calibrated_probability")), F.sum("major_outages")).collect()
    assert len(totals) == 4
    for _, expected, ones in totals:
        assert expected == pytest.approx(ones)


def test_unrepairable_readings_are_kept_apart(spark, small_tables, monkeypatch, scratch):
    monkeypatch.setattr(repair, "new_run_dir", lambda spark, name: f"{scratch}/{name}")
    good = repair.repaired_readings(spark, small_tables)
    apart = spark.read.parquet(f"{scratch}/repaired-readings/quarantine")
    coded = cleaned_readings(spark, small_tables).where("fips_code IS NOT NULL")
    assert good.count() + apart.count() == coded.count()
    assert apart.where(county_codes.repaired_code(F.col("fips_code")).isNotNull()).count() == 0
