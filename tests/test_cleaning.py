"""Cleaning rules: names, counts, times, aliases, reject reasons, rescue."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyrisk.functions.parsing import TIME_FORMATS, lenient_count, reading_time, strict_long
from countyrisk.functions.text import normalize_county, normalize_state
from countyrisk.operators.cleaning import clean_readings, standardize
from countyrisk.schema import CLEAN_COLUMNS, RAW_OUTAGE_SCHEMA
from countyrisk.sources.ingest import apply_declared_schema

COUNTY_CASES = [
    ("  miami-dade COUNTY ", "Miami-dade"),
    ("DeKalb", "Dekalb"),
    ("O'BRIEN county", "O'brien"),
    ("orleans parish", "Orleans Parish"),
    ("DOÑA ANA", "Doña Ana"),
    ("County", "County"),
    ("a county county", "A County"),
    ("   ", ""),
    ("Harbor Crest\t", "Harbor Crest\t"),
    (None, None),
]


def test_county_names(spark):
    df = spark.createDataFrame(COUNTY_CASES, "raw string, want string")
    got = df.select("want", normalize_county(F.col("raw")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["want"]


def test_state_names(spark):
    df = spark.createDataFrame([(" ohio ",), ("OH",), ("\tohio",), (None,)], "raw string")
    got = [r[0] for r in df.select(normalize_state(F.col("raw"))).collect()]
    assert got == ["OHIO", "OH", "\tOHIO", None]


TIME_CASES = [
    ("3/7/2021 4:15", dt.datetime(2021, 3, 7, 4, 15)),
    ("3/7/2021", dt.datetime(2021, 3, 7)),
    ("2021-03-07T23:30:00-05:00", dt.datetime(2021, 3, 8, 4, 30)),
    ("2021-03-07 23:30:00", dt.datetime(2021, 3, 7, 23, 30)),
    ("2021", dt.datetime(2021, 1, 1)),
    ("2/30/2021", None),
    ("3/7/21", None),
    ("3/7/2021 4:15:00", None),
    ("0000-00-00 00:00:00", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_reading_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r[0] for r in df.select(reading_time(F.col("t"))).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_count_typing(spark):
    texts = ["1,200", " 12 ", "0", "-3", "12.7", "1e3", "", "12 000", "n/a", "+5", "99999999999999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_long(F.col("t")), lenient_count(F.col("t"))).collect()
    strict = [r[0] for r in rows]
    lenient = [r[1] for r in rows]
    assert strict == [None, None, 0, -3, None, None, None, None, None, 5, None, None]
    assert lenient == [1200, 12, 0, -3, None, None, None, None, None, 5, None, None]


def test_declared_schema_rescues_misfits(spark):
    rows = [
        ("01001", "Autauga", "Alabama", "100", "2024-01-01 00:15:00"),
        ("01001", "Autauga", "Alabama", "1,200", "2024-01-01 00:30:00"),
        ("01001", "Autauga", "Alabama", " 12 ", "2024-01-01 00:45:00"),
        ("01001", "Autauga", "Alabama", "", "2024-01-01 01:00:00"),
        ("01001", "Autauga", "Alabama", None, "2024-01-01 01:15:00"),
        ("01001", "Autauga", "Alabama", "99999999999999999999", "2024-01-01 01:30:00"),
    ]
    raw = spark.createDataFrame(rows, ",".join(f"{f.name} string" for f in RAW_OUTAGE_SCHEMA.fields))
    typed = apply_declared_schema(raw, RAW_OUTAGE_SCHEMA).collect()
    assert [r["sum"] for r in typed] == [100, None, None, None, None, None]
    rescued = [r["_rescued_data"] for r in typed]
    assert rescued[0] is None and rescued[3] is None and rescued[4] is None
    assert "1,200" in rescued[1] and " 12 " in rescued[2] and "99999999999999999999" in rescued[5]


def test_first_alias_wins_even_when_null(spark):
    df = spark.createDataFrame(
        [("01001", "autauga", "al", None, "7", "2024-01-01 00:15:00")],
        "FIPS string, county_name string, State string, customers_out string, sum string, timestamp string",
    )
    out = clean_readings(df).collect()
    assert len(out) == 1
    row = out[0]
    assert row["customers_out"] is None
    assert row["latitude"] is None and row["longitude"] is None and row["utility"] is None
    assert row["state"] == "AL" and row["county"] == "Autauga" and row["fips_code"] == "01001"
    assert list(clean_readings(df).columns) == CLEAN_COLUMNS


def test_provider_attributes(spark):
    df = spark.createDataFrame(
        [("01001", "x", "s", "1,500", "2024-01-01 00:15:00", "30.5", "NA", "Power Co")],
        "FIPS string, county_name string, State string, customers_out_count string, timestamp string, "
        "lat string, lng string, provider string",
    )
    row = clean_readings(df).first()
    assert row["customers_out"] == 1500 and row["latitude"] == 30.5 and row["longitude"] is None
    assert row["utility"] == "Power Co"


def test_reject_reasons_in_order(spark):
    rows = [
        (None, None, "bad", "-1"),
        ("s", None, "bad", "-1"),
        ("s", "c", "bad", "-1"),
        ("s", "c", "2024-01-01", "-1"),
        ("s", "", "2024-01-01", "0"),
        ("s", "c", "2024-01-01", None),
    ]
    df = spark.createDataFrame(rows, "state string, county string, run_start_time string, customers_out string")
    got = [r["reject_reason"] for r in standardize(df).collect()]
    assert got == ["missing_state", "missing_county", "bad_time", "negative_count", None, None]


def _county_rule(text):
    if text is None:
        return None
    words = text.strip(" ").split(" ")
    titled = " ".join(w[:1].upper() + w[1:].lower() for w in words)
    return re.sub(r"[ \t\n\r\f\v]+County$", "", titled)


def _strict_rule(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def _lenient_rule(text):
    if text is None:
        return None
    return _strict_rule(text.replace(",", "").strip(" \t\n\r\f\v"))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.lists(st.sampled_from(list("aBcD eF\t") + ["County", "county", "COUNTY", " "]), max_size=8).map("".join),
        min_size=1,
        max_size=20,
    ),
    st.lists(
        st.text(alphabet=st.sampled_from(list("0123456789,+- .e")), max_size=22),
        min_size=1,
        max_size=20,
    ),
)
def test_rules_match_plain_statements(spark, names, counts):
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r[0] for r in df.select(normalize_county(F.col("t"))).collect()]
    assert got == [_county_rule(n) for n in names]
    cf = spark.createDataFrame([(c,) for c in counts], "t string")
    rows = cf.select(strict_long(F.col("t")), lenient_count(F.col("t"))).collect()
    assert [r[0] for r in rows] == [_strict_rule(c) for c in counts]
    assert [r[1] for r in rows] == [_lenient_rule(c) for c in counts]


def test_layouts_that_are_left_out_would_not_have_fitted(spark):
    texts = [t for t, _ in TIME_CASES] + ["+12021-03-07 01:02:03", "3-7-2021 4:15", "3/7/2021 4-15", "3/7/+12021", "2021/03/07 04:15:00", " 3/7/2021", ":/-"]
    texts = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.col("text")
    for layout in TIME_FORMATS:
        plain = F.try_to_timestamp(text, F.lit(layout))
        fitting = texts.where(plain.isNotNull()).select("text", plain.cast("string").alias("want"), reading_time(text).cast("string").alias("got"))
        for row in fitting.collect():
            assert row["got"] == row["want"], (layout, row["text"])


def test_dropping_lines_needs_no_cleaned_names(spark, capsys):
    rows = [("01001", " autauga COUNTY", "al", 5, "3/7/2021 4:15"), ("01001", None, "al", 5, "3/7/2021"), ("01001", "x", None, 5, "3/7/2021")]
    lines = spark.createDataFrame(rows, "fips_code string, county string, state string, sum bigint, run_start_time string")
    cleaned = clean_readings(lines.repartition(1))
    assert [r["county"] for r in cleaned.collect()] == ["Autauga"]
    capsys.readouterr()
    cleaned.explain()
    plan = capsys.readouterr().out
    dropping = [line for line in plan.splitlines() if "Filter" in line]
    assert dropping and not any("initcap" in line for line in dropping)


def test_each_time_and_count_is_read_from_its_text_once(spark, capsys):
    rows = [("01001", "Autauga", "al", "5", "3/7/2021 4:15"), ("01001", "Autauga", "al", "-5", "3/7/2021"), ("01001", "Autauga", "al", "x", "no time")]
    lines = spark.createDataFrame(rows, "fips_code string, county string, state string, sum string, run_start_time string")
    cleaned = clean_readings(lines.repartition(1))
    capsys.readouterr()
    cleaned.explain()
    plan = capsys.readouterr().out
    assert plan.count("M/d/yyyy H:mm") == 1
    assert plan.count("try_cast(trim(replace(") == 1
    assert [(r["event_timestamp"], r["customers_out"]) for r in cleaned.collect()] == [(dt.datetime(2021, 3, 7, 4, 15), 5)]
