"""Silent utilities, on deliveries made up for the tests, in one run and in many."""

from __future__ import annotations

import datetime as dt
import os
import random

from countyrisk.operators import silences
from countyrisk.streaming.pipeline import PipelinePaths
from countyrisk.streaming.silences import read_silent_feeds, watch_deliveries

START = dt.datetime(2021, 1, 1)
LINES = "utility string, landed_at timestamp"


def _day(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def _expected(lines):
    """The silences of all lines, utility by utility."""
    found, latest = set(), max((at for _, at in lines), default=None)
    for utility in {u for u, _ in lines if u is not None}:
        days = sorted({at for u, at in lines if u == utility})
        for at, following in zip(days, days[1:] + [None]):
            if (following or latest) - at > dt.timedelta(days=45):
                found.add((utility, at, at + dt.timedelta(days=45), following))
    return found


def _paths(folder: str) -> PipelinePaths:
    return PipelinePaths(landing_root=folder, outage_source=f"{folder}/o", provider_source=f"{folder}/p", warehouse=f"{folder}/warehouse")


def test_any_split_gives_the_same_silences(spark):
    draw = random.Random(8)
    lines = [(draw.choice(["A", "a", "B ", "", None]), _day(draw.choice([draw.randint(0, 900), 45 * draw.randint(0, 20)]))) for _ in range(70)]
    lines = sorted(lines + lines[:9] + [("Gone", _day(3)), ("Due", _day(855)), (None, _day(900))], key=lambda line: line[1])
    for cuts in ([], [1, 30, 31, 60], sorted(draw.sample(range(len(lines)), 6))):
        pauses = spark.createDataFrame([], silences.PAUSE_SCHEMA)
        for start, end in zip([0, *cuts], [*cuts, len(lines)]):
            pauses = silences.add_deliveries(pauses, spark.createDataFrame(lines[start:end], LINES))
            pauses = spark.createDataFrame(pauses.collect(), silences.PAUSE_SCHEMA)
            rows = [tuple(r) for r in silences.silent_feeds(pauses).collect()]
            assert len(rows) == len(set(rows)) and set(rows) == _expected(lines[:end])


def test_a_stopped_run_neither_loses_nor_repeats_a_silence(spark, scratch):
    paths, landing = _paths(scratch), f"{scratch}/lines"
    waves = [[("A", _day(0)), ("B", _day(0))], [("B", _day(40)), ("B", _day(46))], [("A", _day(50)), ("B", _day(99))]]
    for wave in waves:
        spark.createDataFrame(wave, LINES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINES).parquet(landing)
        assert watch_deliveries(stream, paths) == 2
        known = _expected([line for w in waves[: waves.index(wave) + 1] for line in w])
        assert {tuple(r) for r in read_silent_feeds(spark, paths).collect()} == known
        # As after a stop before the micro-batch was marked as done.
        last = waves.index(wave)
        commits = f"{paths.checkpoint('silent_feeds')}/commits".removeprefix("file:")
        for name in (f"{commits}/{last}", f"{commits}/.{last}.crc"):
            os.remove(name)
        assert watch_deliveries(stream, paths) == 2
        assert sorted(map(tuple, read_silent_feeds(spark, paths).collect()), key=repr) == sorted(known, key=repr)


def test_no_deliveries(spark):
    empty = spark.createDataFrame([], silences.PAUSE_SCHEMA)
    assert not silences.silent_feeds(silences.add_deliveries(empty, spark.createDataFrame([], LINES))).collect()
