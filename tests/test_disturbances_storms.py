"""State-wide disturbances, thresholds by state and storm footprints, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from countyrisk.operators import disturbances, state_thresholds, storms
from countyrisk.plans import repair, reports

START = dt.datetime(2021, 3, 1)
READING = "event_timestamp timestamp, event_date date, fips_code string, state string, county string, customers_out bigint, utility string"


def _reading(minutes, out, code="01001", state="ALABAMA", year=2021):
    time = START.replace(year=year) + dt.timedelta(minutes=minutes)
    return time, time.date(), code, state, "Place", out, None


def _found(spark, rows, coverage=()):
    known = spark.createDataFrame(list(coverage), "state string, year int, coverage_pct double")
    found = disturbances.state_disturbances(spark.createDataFrame(rows, READING), known).orderBy("state", "started_at").collect()
    return [((r["started_at"] - START) / dt.timedelta(minutes=1), (r["ended_at"] - r["started_at"]).seconds // 60, *r[3:]) for r in found]


def test_disturbances_end_at_gaps_and_low_estimates(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [_reading(m, 60_000) for m in (0, 15, 30, 45)]  # an hour
    rows += [_reading(60, 50_000)]  # not above
    rows += [_reading(m, 60_000) for m in (75, 90, 105)]  # three quarters
    rows += [_reading(m, 60_000) for m in (121, 136, 150, 165, 180)]  # after a gap of 16 minutes
    rows += [_reading(136, 5_000, "01003"), _reading(136, 5_000, "01003"), _reading(150, 5_000, "01005"), _reading(165, 0, "01007")]
    assert _found(spark, rows) == [(0, 60, 60_000, at(0), 1), (121, 74, 65_000, at(136), 3)]
    assert _found(spark, rows[:3]) == [] and _found(spark, []) == []


def test_later_coverage_changes_no_earlier_estimate(spark):
    rows = [_reading(m, 30_000) for m in range(0, 60, 15)]
    coverage = [("Alabama ", 2019, 40.0), ("alabama", 2019, 50.0), ("Alabama", 2020, None), ("Alabama", 2021, 0.0), ("Alabama", 2021, 120.0)]
    assert [r[2] for r in _found(spark, rows, coverage)] == [60_000]
    assert [r[2] for r in _found(spark, rows, coverage + [("Alabama", 2022, 10.0)])] == [60_000]
    assert _found(spark, rows, [("Alabama", 2022, 10.0), ("Alaska", 2020, 10.0)]) == []


@pytest.mark.parametrize("months", [(1, 12), (3, 3), (2, 9)])
def test_state_thresholds_keep_their_error_bound(spark, months):
    draw = random.Random(5)
    rows = [
        (state, dt.date(2021, draw.randint(1, 12), draw.randint(1, 28)), int(draw.lognormvariate(mean, 1.5)) // step * step)
        for state, mean, step, n in (("BIG", 8, 1, 30_000), ("SMALL", 4, 10, 9_000), ("TIES", 7, 4_000, 3_000))
        for _ in range(n)
    ] + [("SMALL", dt.date(2021, 3, 1), None)]
    days = spark.createDataFrame(rows, "state string, event_date date, max_customers_out bigint").repartition(7)
    first, last = (dt.date(2021, m, 15) for m in months)
    found = state_thresholds.state_major_thresholds(state_thresholds.monthly_summaries(days), first, last).collect()
    period = [(s, v) for s, d, v in rows if v is not None and months[0] <= d.month <= months[1]]
    share = sum(v >= 5000 for _, v in period) / len(period)
    assert len(found) == 3
    for state, n, rate, threshold in found:
        own = [v for s, v in period if s == state]
        assert n == len(own) and rate == pytest.approx(sum(v >= 5000 for v in own) / n) and threshold in own
        assert sum(v > threshold for v in own) / n <= share + 0.01
        assert sum(v >= threshold for v in own) / n >= share - 0.01


def _storms_one_by_one(hits):
    """The same groups by walking from hit to hit."""
    left, found = set(hits), []
    while left:
        group = [left.pop()]
        for h, y, x in group:
            near = {(h + a, y + b, x + c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)} & left
            left -= near
            group += near
        found.append(group)
    return found


def test_storms_equal_a_walk_over_neighbours(spark):
    draw = random.Random(2)
    hits = {(draw.randint(0, 12), draw.randint(-8, 8), draw.randint(-8, 8)): draw.randint(5000, 9000) for _ in range(260)}
    # A long storm that moves one cell an hour.
    hits |= {(h, 60, 30 + h): 7000 + h for h in range(40)}
    place = lambda cell: cell / 2 + draw.uniform(0.01, 0.49)
    rows = [(START + dt.timedelta(hours=h, minutes=draw.randint(0, 59)), place(y), place(x), out) for (h, y, x), out in hits.items()]
    rows += [(rows[0][0], rows[0][1], rows[0][2], 5000)] * 3
    # None of these has a usable place or size.
    rows += [(START, a, b, 9999) for a, b in ((None, 1.0), (0.0, 1.0), (91.0, 1.0), (1.0, -181.0), (float("nan"), 1.0))] + [(START, 5.2, 5.2, 4999)]
    frame = spark.createDataFrame(rows, "event_timestamp timestamp, latitude double, longitude double, customers_out bigint")
    expected = set()
    for group in _storms_one_by_one(hits):
        start = min(group)
        for cell in {h[1:] for h in group}:
            hours = [h for h in group if h[1:] == cell]
            times = [START + dt.timedelta(hours=h) for h in (start[0], min(hours)[0], max(hours)[0])]
            expected.add((times[0], start[1] / 2, start[2] / 2, cell[0] / 2, cell[1] / 2, *times[1:], max(hits[h] for h in hours)))
    found = [tuple(r) for r in storms.storm_footprints(frame).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert not storms.storm_footprints(frame.limit(0)).collect()


def test_jobs_over_whole_tables(spark, small_tables):
    found = repair.state_major_thresholds_job(spark, small_tables)
    days = repair.repaired_county_days_job(spark, small_tables).where("max_customers_out IS NOT NULL")
    assert found.agg(F.sum("county_days")).first()[0] == days.count()
    keys = ["storm_started_at", "storm_latitude", "storm_longitude", "cell_latitude", "cell_longitude"]
    cells = reports.storm_footprints_job(spark, small_tables)
    assert cells.select(keys).distinct().count() == cells.count()
