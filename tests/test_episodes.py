"""Outage episodes: against a plain walk through the readings, and as a stream with late lines and a stopped run."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from countyrisk.operators.episodes import EPISODE_SCHEMA, merge_episodes, reading_episodes
from countyrisk.session import use_utc
from countyrisk.streaming import pipeline
from countyrisk.streaming.episodes import read_outage_episodes, update_outage_episodes

START = dt.datetime(2021, 3, 1)
QUARTER = dt.timedelta(minutes=15)


def _readings(spark, rows):
    """Rows of code, minutes after the start, and count."""
    timed = [(code, None if m is None else START + dt.timedelta(minutes=m), n) for code, m, n in rows]
    return spark.createDataFrame(timed, "fips_code string, event_timestamp timestamp, customers_out bigint")


def _walk(rows):
    """The same episodes, one reading after the other."""
    found, last = [], {}
    for code, m, n in sorted((r for r in rows if r[2] != 0), key=lambda r: (r[0], r[1])):
        at = START + dt.timedelta(minutes=m)
        if code not in last or at > last[code][2]:
            last[code] = [code, at, at, 0, None, None]
            found.append(last[code])
        episode = last[code]
        episode[2], episode[3] = at + QUARTER, episode[3] + 1
        if n is not None and (episode[4] is None or n > episode[4]):
            episode[4:] = n, at
    return sorted(map(tuple, found))


def _rows(episodes):
    return sorted(map(tuple, episodes.collect()))


def test_episodes_do_not_depend_on_the_order_of_arrival(spark):
    use_utc(spark)
    draw = random.Random(4)
    rows = [(draw.choice(["01001", "01003"]), draw.randrange(0, 9000, 5), draw.choice([None, 0, 1, 7, 7, 90])) for _ in range(600)]
    expected = _walk(rows)
    assert 20 < len(expected) < 400
    assert _rows(merge_episodes(reading_episodes(_readings(spark, rows)))) == expected
    stored = spark.createDataFrame([], EPISODE_SCHEMA)
    for part in (rows[400:], rows[:150], rows[150:400]):
        stored = merge_episodes(stored.unionByName(reading_episodes(_readings(spark, part))))
    assert _rows(stored) == expected


def test_episodes_of_odd_readings(spark):
    use_utc(spark)
    rows = [(" 1001", 0, None), ("01001", 15, None), ("01001", 31, 5), ("x", 0, 5), (None, 0, 5), ("01001", None, 5), ("01001", 31, 5)]
    at = [START + dt.timedelta(minutes=m) for m in (0, 30, 31, 46)]
    assert _rows(merge_episodes(reading_episodes(_readings(spark, rows)))) == [
        ("01001", at[0], at[1], 2, None, None),
        ("01001", at[2], at[3], 2, 5, at[2]),
    ]


@pytest.fixture()
def paths(spark, scratch):
    found = pipeline.PipelinePaths(f"{scratch}/landing", f"{scratch}/landing/a", f"{scratch}/landing/b", f"{scratch}/warehouse")
    use_utc(spark)
    pipeline.ensure_folders(spark, found)
    return found


def test_late_readings_join_stored_episodes(spark, paths):
    def deliver(rows) -> None:
        readings = _readings(spark, rows).withColumn("event_date", F.to_date("event_timestamp"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in pipeline.CLEAN_SCHEMA.fields if f.name not in readings.columns]
        cleaned = readings.select("*", *missing).select(pipeline.CLEAN_SCHEMA.names)
        pipeline.with_month(cleaned).write.mode("append").partitionBy("event_month").parquet(paths.silver_outages)
        update_outage_episodes(spark, paths)

    assert _rows(read_outage_episodes(spark, paths)) == []
    first, late = [("01001", 0, 3), ("01001", 30, 9), ("01003", 0, 1)], [("01001", 15, 4)]
    deliver(first)
    assert _rows(read_outage_episodes(spark, paths)) == _walk(first)
    deliver(late)
    assert _rows(read_outage_episodes(spark, paths)) == _walk(first + late)
    # Without its commit, the second micro-batch counts as stopped before its end and is repeated.
    commits = f"{paths.checkpoint('outage_episodes')}/commits"
    for name in ("1", ".1.crc"):
        os.remove(f"{commits}/{name}")
    assert _rows(read_outage_episodes(spark, paths)) == _walk(first)
    update_outage_episodes(spark, paths)
    assert _rows(read_outage_episodes(spark, paths)) == _walk(first + late)
