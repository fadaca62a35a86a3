"""County-day rollup and history features on small hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyrisk.operators import history
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.operators.summaries import state_summary
from countyrisk.schema import COUNTY_DAY_SCHEMA, TARGET

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(d.year, d.month, d.day), d, f, "AL", "Autauga", v, None, None, None, "f.csv", "t") for d, f, v in rows],
        "event_timestamp timestamp, event_date date, fips_code string, state string, county string, "
        "customers_out bigint, latitude double, longitude double, utility string, source_file string, "
        "processing_time string",
    )


def test_rollup_and_state_summary(spark):
    readings = _readings(
        spark,
        [(D1, "01001", 100), (D1, "01001", 5000), (D1, "01001", None), (D2, "01001", 4999), (D1, "01003", None), (D1, None, 7)],
    )
    days = county_day_rollup(readings)
    got = {(r["fips_code"], r["event_date"]): r for r in days.collect()}
    assert len(got) == 3
    a = got[("01001", D1)]
    assert (a["outage_observations"], a["avg_customers_out"], a["max_customers_out"], a["total_customers_out"], a["major_outage"]) == (3, 2550.0, 5000, 5100, 1)
    b = got[("01001", D2)]
    assert (b["outage_observations"], b["max_customers_out"], b["major_outage"]) == (1, 4999, 0)
    c = got[("01003", D1)]
    assert (c["outage_observations"], c["avg_customers_out"], c["max_customers_out"], c["major_outage"]) == (1, None, None, None)
    s = state_summary(days).first()
    assert (s["counties_observed"], s["county_day_records"], s["major_outage_rate"], s["avg_customers_out"], s["worst_observed_outage"]) == (2, 3, 0.5, 3774.5, 5000)


SERIES = [
    ("2024-01-01", 100), ("2024-01-02", 5000), ("2024-01-03", 4999), ("2024-01-07", 20), ("2024-01-08", 8000),
    ("2024-01-09", 10), ("2024-01-10", 30), ("2024-01-11", 40), ("2024-01-12", 50), ("2024-02-01", 60),
]
# Expected: weekday, gap, previous max, max3, avg3, majors3, max7, avg7, majors7, target.
EXPECTED = [
    (0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    (1, 1, 100, 100, 100, 0, 100, 100, 0, 0),
    (2, 1, 5000, 5000, 2550, 1, 5000, 2550, 1, 0),
    (6, 4, 4999, 5000, 3366.333, 1, 5000, 3366.333, 1, 1),
    (0, 1, 20, 5000, 3339.667, 1, 5000, 2529.75, 1, 0),
    (1, 1, 8000, 8000, 4339.667, 1, 8000, 3623.8, 2, 0),
    (2, 1, 10, 8000, 2676.667, 1, 8000, 3021.5, 2, 0),
    (3, 1, 30, 8000, 2680, 1, 8000, 2594.143, 2, 0),
    (4, 1, 40, 40, 26.667, 0, 8000, 2585.571, 2, 0),
    (3, 20, 50, 50, 40, 0, 8000, 1878.429, 1, None),
]


def _series_days(spark):
    rows = []
    for d, v in SERIES:
        date = dt.date.fromisoformat(d)
        rows.append((date, "01001", "AL", "Autauga", 1, float(v), v, v, None, None, int(v >= 5000)))
    return spark.createDataFrame(rows, COUNTY_DAY_SCHEMA)


def test_scoring_features_follow_observed_rows(spark):
    feats = history.scoring_features(_series_days(spark)).orderBy("event_date").collect()
    labels = history.next_day_labels(history.complete_case_days(_series_days(spark))).orderBy("event_date").collect()
    label_by_date = {r["event_date"]: r[TARGET] for r in labels}
    for row, want in zip(feats, EXPECTED):
        got = (
            row["event_day_of_week"],
            row["days_since_previous_observation"],
            row["previous_max_customers_out"],
            row["rolling_3_day_max_customers_out"],
            round(row["rolling_3_day_avg_customers_out"], 3),
            row["rolling_3_day_major_outages"],
            row["rolling_7_day_max_customers_out"],
            round(row["rolling_7_day_avg_customers_out"], 3),
            row["rolling_7_day_major_outages"],
            label_by_date.get(row["event_date"]),
        )
        assert got == tuple(pytest.approx(x) if isinstance(x, float) else x for x in want)


def test_features_never_depend_on_later_rows(spark):
    full = history.scoring_features(_series_days(spark)).orderBy("event_date").collect()
    cut = dt.date(2024, 1, 9)
    early_days = _series_days(spark).where(f"event_date < '{cut}'")
    early = history.scoring_features(early_days).orderBy("event_date").collect()
    assert [tuple(r) for r in early] == [tuple(r) for r in full if r["event_date"] < cut]


def test_spelling_variants_order_by_state_then_county(spark):
    rows = [
        (D1, "01001", "AL", "Autauga", 1, 10.0, 10, 10, None, None, 0),
        (D1, "01001", "AL", "Autauga\t", 1, 20.0, 20, 20, None, None, 0),
    ]
    days = spark.createDataFrame(rows, COUNTY_DAY_SCHEMA)
    out = history.add_history(days).orderBy("county").collect()
    assert out[0]["previous_max_customers_out"] is None
    assert out[1]["previous_max_customers_out"] == 10
    assert out[1]["days_since_previous_observation"] == 0


def test_major_outage_spells(spark):
    from countyrisk.operators.summaries import major_outage_spells

    rows = []
    majors = {1, 2, 3, 7, 9, 10}
    for day in range(1, 12):
        v = 6000 + day if day in majors else 10
        rows.append((dt.date(2024, 1, day), "01001", "AL", "Autauga", 1, float(v), v, v, None, None, int(v >= 5000)))
    rows.append((dt.date(2024, 1, 8), "01001", "AL", "Autauga\t", 1, 7000.0, 7000, 7000, None, None, 1))
    spells = major_outage_spells(spark.createDataFrame(rows, COUNTY_DAY_SCHEMA)).orderBy("spell_start").collect()
    got = [(r["spell_start"].day, r["spell_end"].day, r["days"], r["peak_customers_out"]) for r in spells]
    assert got == [(1, 3, 3, 6003), (7, 10, 4, 7000)]


def test_results_ignore_partitioning(spark, tables_sf001):
    from countyrisk.plans.daily import cleaned_readings

    readings = cleaned_readings(spark, tables_sf001).cache()

    def rows(df):
        return sorted(
            (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
        )

    base = rows(history.scoring_features(county_day_rollup(readings)))
    for n in (1, 5, 17):
        assert rows(history.scoring_features(county_day_rollup(readings.repartition(n)))) == base


def test_approximate_state_counties_within_tolerance(spark, tables_sf001):
    from countyrisk.operators.summaries import state_summary_approx
    from countyrisk.plans.daily import county_days as days_of

    days = days_of(spark, tables_sf001).cache()
    exact = {r["state"]: r for r in state_summary(days).collect()}
    approx = {r["state"]: r for r in state_summary_approx(days).collect()}
    assert exact.keys() == approx.keys()
    for state, row in exact.items():
        n, est = row["counties_observed"], approx[state]["counties_observed"]
        assert abs(est - n) <= max(1, 0.1 * n)
        assert row["county_day_records"] == approx[state]["county_day_records"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 9000))), min_size=2, max_size=30),
    st.integers(1, 40),
)
def test_history_never_looks_ahead(spark, readings, cut_day):
    """Dropping every day after a cut leaves the features of earlier days unchanged."""
    base = dt.date(2024, 1, 1)
    rows = {}
    for day, county, value in readings:
        key = (base + dt.timedelta(days=day), f"0100{county}")
        rows[key] = value
    data = [
        (d, f, "AL", "X", 1, None if v is None else float(v), v, v, None, None, None if v is None else int(v >= 5000))
        for (d, f), v in rows.items()
    ]
    days = spark.createDataFrame(data, COUNTY_DAY_SCHEMA)
    cut = base + dt.timedelta(days=cut_day)
    full = {(r["event_date"], r["fips_code"]): tuple(r) for r in history.scoring_features(days).collect()}
    early = history.scoring_features(days.where(F.col("event_date") < F.lit(cut))).collect()
    for r in early:
        assert tuple(r) == full[(r["event_date"], r["fips_code"])]
