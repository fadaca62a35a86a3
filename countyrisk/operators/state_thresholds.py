"""Major-outage thresholds tuned to each state, from stored monthly summaries.

A common threshold flags many days in populous states and hardly any in small
ones. Each state's own threshold makes major days as rare there as the common one makes
them overall. A summary per state and month holds a quantile sketch; sketches of any
months merge, so a new period needs no second pass over the county-days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.schema import MAJOR_OUTAGE_THRESHOLD

#: Sketch size. Shares read from merged sketches of this size are off by about 0.001, a tenth of what is allowed.
SKETCH_SIZE = 4096


def monthly_summaries(days: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """Per state and month: county-days with a maximum, those at ``threshold`` or more, and a sketch of the maxima."""
    known = days.where(F.col("max_customers_out").isNotNull())
    return known.groupBy("state", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("county_days"),
        F.count_if(F.col("max_customers_out") >= threshold).alias("major_days"),
        F.kll_sketch_agg_bigint("max_customers_out", SKETCH_SIZE).alias("maxima"),
    )


def state_major_thresholds(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Each state's threshold for the months from ``first`` to ``last``, both included; all months without them.

    ``common_rate`` is the share of the state's county-days that the common threshold flags. About the
    share that it flags over all states reaches ``major_threshold``, one of the state's own maxima.
    """
    if first is not None:
        summaries = summaries.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last is not None:
        summaries = summaries.where(F.col("month") <= F.lit(last))
    states = summaries.groupBy("state").agg(
        F.sum("county_days").alias("county_days"),
        F.sum("major_days").alias("major_days"),
        F.kll_merge_agg_bigint("maxima", SKETCH_SIZE).alias("maxima"),
    )
    # A sketch is asked for a fixed share only, so this one number is read first; NULL without any county-day.
    share = summaries.agg(F.sum("major_days") / F.sum("county_days")).first()[0] or 0.0
    return states.select(
        "state",
        "county_days",
        (F.col("major_days") / F.col("county_days")).alias("common_rate"),
        F.kll_sketch_get_quantile_bigint("maxima", F.lit(1.0 - share)).alias("major_threshold"),
    )
