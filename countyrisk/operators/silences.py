"""Silences of a feed: times in which a utility delivered nothing while others went on.

Without them, missing data looks like a time without outages. What has to be kept between
deliveries is one row per utility and past silence, however long the feed has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days without a delivery after which a utility counts as silent.
SILENT_DAYS = 45

#: Past silences, with the delivery that ended them, and each utility's latest delivery, with none.
PAUSE_SCHEMA = "utility string, last_delivery_at timestamp, resumed_at timestamp"


def _overdue(delivery: str, days: int) -> Column:
    return F.col(delivery) + F.make_dt_interval(F.lit(days))


def add_deliveries(pauses: DataFrame, lines: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """``pauses`` after further lines of the feed, given by ``utility`` and ``landed_at``.

    Lines must not land before those added earlier. Lines of no utility only show that the feed goes on.
    """
    latest = pauses.where("resumed_at IS NULL").select("utility", "last_delivery_at")
    # A utility delivers once per file, however many lines the file has.
    landed = lines.select("utility", F.col("landed_at").alias("last_delivery_at")).unionByName(latest).distinct()
    following = F.lead("last_delivery_at").over(Window.partitionBy("utility").orderBy("last_delivery_at"))
    silent = F.col("utility").isNotNull() & (F.col("resumed_at") > _overdue("last_delivery_at", days))
    found = landed.withColumn("resumed_at", following).where(F.col("resumed_at").isNull() | silent)
    return pauses.where("resumed_at IS NOT NULL").unionByName(found)


def silent_feeds(pauses: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """All silences so far; ``resumed_at`` is NULL while one lasts."""
    # The feed's latest line is also some utility's latest, or one of no utility.
    feed_at = pauses.agg(F.unix_micros(F.max(F.greatest("last_delivery_at", "resumed_at")))).first()[0]
    overdue_at = _overdue("last_delivery_at", days)
    until = F.coalesce("resumed_at", F.timestamp_micros(F.lit(feed_at).cast("long")))
    return pauses.where(F.col("utility").isNotNull() & (until > overdue_at)).select(
        "utility", "last_delivery_at", overdue_at.alias("overdue_at"), "resumed_at"
    )
