"""County-day rollup of cleaned readings and the major-outage label.

One hash aggregation on the four county-day keys. Spark aggregates partially
before the shuffle, so a county with a very large share of the readings is
reduced to one partial row per task and key before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.schema import COUNTY_DAY_COLUMNS, COUNTY_DAY_KEYS, MAJOR_OUTAGE_THRESHOLD


def major_flag(max_customers_out: Column, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> Column:
    """1 when the day's maximum reaches the threshold, 0 below, NULL without a maximum."""
    return (max_customers_out >= F.lit(threshold)).cast("int")


def require_keys(readings: DataFrame) -> DataFrame:
    """Drop readings without FIPS, state or county before they are rolled up."""
    return readings.where(
        F.col("fips_code").isNotNull() & F.col("state").isNotNull() & F.col("county").isNotNull()
    )


def county_day_rollup(readings: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """One row per event_date, fips_code, state and county.

    Observations count every reading, NULL counts and repeats included;
    mean, maximum and total use the non-NULL counts; coordinates are
    averaged where present.
    """
    days = require_keys(readings).groupBy(*COUNTY_DAY_KEYS).agg(
        F.count(F.lit(1)).alias("outage_observations"),
        F.avg("customers_out").alias("avg_customers_out"),
        F.max("customers_out").alias("max_customers_out"),
        F.sum("customers_out").alias("total_customers_out"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )
    return days.withColumn("major_outage", major_flag(F.col("max_customers_out"), threshold)).select(
        *COUNTY_DAY_COLUMNS
    )
