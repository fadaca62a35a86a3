"""Outage episodes: each county's outages from the first reading to restoration.

Episodes merge: those of some readings, joined with those of others, are the
episodes of all of them, in whatever order they come. Late readings therefore
revise stored episodes, and the readings behind those are not needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.operators.county_codes import repaired_code

EPISODE_SCHEMA = (
    "fips_code string, started_at timestamp, ended_at timestamp, readings bigint, peak_customers_out bigint, peak_at timestamp"
)


def reading_episodes(readings: DataFrame) -> DataFrame:
    """One episode of a quarter hour per county code and reading time.

    Codes are repaired first; readings without a usable code or with nobody out
    are left out. A missing count is an outage of unknown size.
    """
    known = readings.select(
        repaired_code(F.col("fips_code")).alias("fips_code"), F.col("event_timestamp").alias("started_at"), "customers_out"
    ).where("fips_code IS NOT NULL AND started_at IS NOT NULL AND (customers_out IS NULL OR customers_out != 0)")
    by_time = known.groupBy("fips_code", "started_at").agg(
        F.count(F.lit(1)).alias("readings"), F.max("customers_out").alias("peak_customers_out")
    )
    return by_time.select(
        "fips_code",
        "started_at",
        F.expr("started_at + INTERVAL 15 MINUTES").alias("ended_at"),
        "readings",
        "peak_customers_out",
        F.when(F.col("peak_customers_out").isNotNull(), F.col("started_at")).alias("peak_at"),
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Join a county's episodes that overlap or follow each other without a gap.

    The window is per county; it holds at most one row per reading time, however
    many readings there are.
    """
    in_order = Window.partitionBy("fips_code").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started_at") <= reached, 0).otherwise(1)
    numbered = episodes.withColumn("begins", begins).withColumn(
        "episode", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # The largest count, then the earliest time that has it.
    peak = F.struct(F.col("peak_customers_out").alias("out"), (-F.unix_micros("peak_at")).alias("earlier"))
    merged = numbered.groupBy("fips_code", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max(F.when(F.col("peak_customers_out").isNotNull(), peak)).alias("peak"),
    )
    return merged.select(
        "fips_code",
        "started_at",
        "ended_at",
        "readings",
        F.col("peak.out").alias("peak_customers_out"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"),
    )
