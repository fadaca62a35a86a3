"""Watch over a feed as it streams in: which utilities have stopped delivering.

A silence is reported by the first micro-batch that passes its due time, whether or not the
utility ever resumes. Two folders take turns, as for outage episodes: a
micro-batch repeated after a stop starts from what the one before it left, so no silence is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.operators import silences
from countyrisk.session import use_utc
from countyrisk.sources.sinks import overwrite_table
from countyrisk.streaming.pipeline import PipelinePaths, latest_commit, run_available

_NAME = "silent_feeds"


def _version(spark: SparkSession, paths: PipelinePaths, batch_id: int) -> DataFrame:
    """What a micro-batch left; nothing before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], silences.PAUSE_SCHEMA)
    return spark.read.schema(silences.PAUSE_SCHEMA).parquet(f"{paths.warehouse}/{_NAME}/{batch_id % 2}")


def read_silent_feeds(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """Silences known after the latest complete micro-batch."""
    return silences.silent_feeds(_version(spark, paths, latest_commit(spark, paths.checkpoint(_NAME))))


def watch_deliveries(lines: DataFrame, paths: PipelinePaths) -> int:
    """Take in the lines that landed since the last run; returns rows read.

    ``lines`` is a stream with ``utility`` and ``landed_at``, in order of landing. Every line of the
    feed belongs in it, also those that cleaning drops.
    """
    use_utc(lines.sparkSession)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        before = _version(batch.sparkSession, paths, batch_id - 1)
        overwrite_table(silences.add_deliveries(before, batch), f"{paths.warehouse}/{_NAME}/{batch_id % 2}")

    return run_available(
        lines.select("utility", "landed_at")
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", paths.checkpoint(_NAME))
        .trigger(availableNow=True)
        .start()
    )
