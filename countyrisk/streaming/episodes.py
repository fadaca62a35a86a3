"""Outage episodes kept current as cleaned readings stream in.

Each micro-batch is merged with the stored episodes into a new version of the
table. Two folders take turns: while one is written, the other keeps the version
of the micro-batch before. A run stopped midway therefore repeats its micro-batch from
the same episodes, and no reading counts twice. The table holds one row per
episode, far fewer than there are readings, so it is rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyrisk.operators.episodes import EPISODE_SCHEMA, merge_episodes, reading_episodes
from countyrisk.session import use_utc
from countyrisk.sources.sinks import overwrite_table
from countyrisk.streaming.pipeline import PipelinePaths, cleaned_rows_stream, latest_commit, run_available


def _version(spark: SparkSession, paths: PipelinePaths, batch_id: int) -> DataFrame:
    """Episodes as a micro-batch left them; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], EPISODE_SCHEMA)
    return spark.read.schema(EPISODE_SCHEMA).parquet(f"{paths.outage_episodes}/{batch_id % 2}")


def read_outage_episodes(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The latest complete version; it stays readable until the second micro-batch after it."""
    return _version(spark, paths, latest_commit(spark, paths.checkpoint("outage_episodes")))


def update_outage_episodes(spark: SparkSession, paths: PipelinePaths) -> int:
    """Add, extend or join episodes by the readings cleaned since the last run; returns rows read."""
    use_utc(spark)

    def revise(batch: DataFrame, batch_id: int) -> None:
        stored = _version(batch.sparkSession, paths, batch_id - 1)
        merged = merge_episodes(stored.unionByName(reading_episodes(batch)))
        overwrite_table(merged, f"{paths.outage_episodes}/{batch_id % 2}")

    return run_available(
        cleaned_rows_stream(spark, paths, ["fips_code", "event_timestamp", "customers_out"])
        .writeStream.foreachBatch(revise)
        .option("checkpointLocation", paths.checkpoint("outage_episodes"))
        .trigger(availableNow=True)
        .start()
    )
