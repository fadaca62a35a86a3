"""Stopped updates, changed settings, exact text rules and repeatable fits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countyrisk.functions.parsing import reading_time, strict_long
from countyrisk.operators import metrics
from countyrisk.plans import training
from countyrisk.schema import COUNTY_DAY_KEYS
from countyrisk.session import use_utc
from countyrisk.streaming import pipeline, refresh


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-07T18:30:00-05:00", dt.datetime(2021, 3, 7, 23, 30)),
        ("2021-03-07 18:30:00.5", dt.datetime(2021, 3, 7, 18, 30, 0, 500_000)),
        ("2021", dt.datetime(2021, 1, 1)),
        ("3/7/2021 4:15", dt.datetime(2021, 3, 7, 4, 15)),
        ("04:15", None),
        ("202103", None),
        (" 2021-03-07", None),
        ("2021-03-07 18:30:00 Europe/Paris", None),
        ("2/30/2021", None),
    ],
)
def test_reading_times(spark, text, expected):
    use_utc(spark)
    shown = F.date_format(reading_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS")
    found = spark.createDataFrame([(text,)], "t string").select(shown).first()[0]
    assert found == (expected and expected.strftime("%Y-%m-%d %H:%M:%S.") + f"{expected.microsecond // 1000:03d}")


def test_counts_end_with_their_digits(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("+12",), ("12\r",)], "t string")
    assert [r[0] for r in rows.select(strict_long(F.col("t"))).collect()] == [12, None, 12, None]


def _paths(folder: str) -> pipeline.PipelinePaths:
    return pipeline.PipelinePaths(f"{folder}/landing", f"{folder}/landing/outages", f"{folder}/landing/provider", f"{folder}/warehouse")


def test_a_repeated_batch_restores_days_lost_while_replacing(spark, scratch):
    paths = _paths(scratch)
    use_utc(spark)
    pipeline.ensure_folders(spark, paths)

    def deliver(day: int) -> None:
        row = [("01001", "Alabama", "Autauga", dt.date(2021, 3, day), 10)]
        readings = spark.createDataFrame(row, "fips_code string, state string, county string, event_date date, customers_out long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in pipeline.CLEAN_SCHEMA.fields if f.name not in readings.columns]
        cleaned = readings.select("*", *missing).select([f.name for f in pipeline.CLEAN_SCHEMA.fields])
        pipeline.with_month(cleaned).write.mode("append").partitionBy("event_month").parquet(paths.silver_outages)

    deliver(1)
    pipeline.recompute_dates(spark, paths, [dt.date(2021, 3, 1)], batch_id=0)
    deliver(2)
    pipeline.recompute_dates(spark, paths, [dt.date(2021, 3, 2)], batch_id=1)
    assert pipeline.read_county_days(spark, paths).count() == 2
    # The stop: the month's old rows are gone and the new ones not in place yet.
    pipeline.read_county_days(spark, paths).limit(0).write.mode("overwrite").parquet(paths.county_days)
    pipeline.recompute_dates(spark, paths, [dt.date(2021, 3, 2)], batch_id=1)
    assert pipeline.read_county_days(spark, paths).count() == 2


def test_another_threshold_is_refused(spark, scratch):
    paths = _paths(scratch)
    refresh._hold_threshold(spark, paths, 5000)
    refresh._hold_threshold(spark, paths, 5000)
    with pytest.raises(ValueError, match="5000"):
        refresh._hold_threshold(spark, paths, 3000)


def test_a_half_written_marker_counts_as_none(spark, scratch):
    pipeline._fs_path(spark, scratch)[0].mkdirs(pipeline._fs_path(spark, f"{scratch}/marker/_temporary")[1])
    assert refresh._read_marker(spark, f"{scratch}/marker") is None


def test_binned_auc_of_candidates_with_separate_score_ranges(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 150).cast("string").alias("run_id"),
        F.lit("outage_only").alias("feature_set"),
        F.lit("random_forest").alias("model_name"),
        ((F.col("id") % 150 + F.rand(1)) / 150).alias("risk_probability"),
    )
    rows = rows.withColumn("next_day_major_outage", (F.rand(2) < (F.col("risk_probability") * 150) % 1).cast("int"))
    exact = {r["run_id"]: r["roc_auc"] for r in metrics.roc_auc(rows).collect()}
    for r in metrics.binned_roc_auc(rows).collect():
        assert abs(r["roc_auc_approx"] / exact[r["run_id"]] - 1) < 0.01


def test_the_forest_does_not_follow_the_partitions(spark, small_tables, scratch):
    split = training.prepare_split(training.county_days(spark, small_tables), scratch, allow_fallback=False)
    found = []
    for n in (1, 5):
        rows = split.rows.repartition(n)
        spread = training.PreparedSplit(rows, split.strategy, split.split_date)
        fitted = training.fit_candidates(spread, f"{scratch}/models{n}", ["outage_only"], ["random_forest"])
        predicted = training.candidate_predictions(spread, fitted).select(*COUNTY_DAY_KEYS, F.round("risk_probability", 9))
        found.append(sorted(map(tuple, predicted.collect()), key=str))
    assert found[0] == found[1] and found[0]
