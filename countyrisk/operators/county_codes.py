"""Repair of damaged county codes and of differing county names.

A county whose code lost a leading zero, or whose name is spelled in several
ways, otherwise splits into several partial histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.operators.ordering import deal_out
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.schema import MAJOR_OUTAGE_THRESHOLD


def repaired_code(fips_code: Column) -> Column:
    """The five-digit county code, NULL when the text can't be repaired to one.

    Surrounding spaces are dropped and one to four digits get their leading
    zeros back.
    """
    code = F.trim(fips_code)
    return F.when(code.rlike(r"\A[0-9]{1,5}\z"), F.lpad(code, 5, "0"))


def county_names(readings: DataFrame) -> DataFrame:
    """One state and county per code: the pair that most of its readings carry.

    Ties go to the smaller state, then the smaller county. There are at most
    100,000 five-digit codes, so the result is small however many readings there are.
    """
    pairs = readings.groupBy("fips_code", "state", "county").agg(F.count(F.lit(1)).alias("n"))
    first = pairs.groupBy("fips_code").agg(F.min(F.struct(-F.col("n"), "state", "county")).alias("name"))
    return first.select("fips_code", "name.state", "name.county")


def with_one_name(readings: DataFrame) -> DataFrame:
    """Give every reading its code's one state and county; codes must be repaired."""
    names = F.broadcast(county_names(readings))
    return readings.drop("state", "county").join(names, "fips_code").select(*readings.columns)


def repaired_county_days(readings: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD) -> DataFrame:
    """County-days with one row per day and code, whatever the readings' spelling."""
    return county_day_rollup(with_one_name(readings), threshold)


def distinct_reports(readings: DataFrame) -> DataFrame:
    """Known counts, each report once: readings of one code, time, utility and count are the same report.

    Readings are dealt out by county and day first, so a task compares those of its own
    county-days only, however much input a scan task reads.
    """
    known = readings.where(F.col("customers_out").isNotNull())
    reports = known.select("fips_code", "event_timestamp", "event_date", "utility", "customers_out")
    return deal_out(reports, "fips_code", "event_date").distinct()


def state_outage_hours(readings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Customer-hours without power per state and year, and per covered customer.

    A reading stands for a quarter hour and each report counts once. Every row of ``coverage`` returns, with
    zero hours when no reading falls into its state and year.
    """
    by_county = distinct_reports(readings).groupBy("fips_code", "event_date").agg(F.sum("customers_out").alias("quarters"))
    states = F.broadcast(county_names(readings).select("fips_code", "state"))
    by_day = by_county.join(states, "fips_code").groupBy("state", "event_date").agg(F.sum("quarters").alias("quarters"))
    by_year = by_day.groupBy(F.col("state").alias("reading_state"), F.year("event_date").alias("reading_year")).agg(
        F.sum("quarters").alias("quarters"), F.min(F.struct((-F.col("quarters")).alias("less"), "event_date")).alias("worst")
    )
    same = (F.upper(F.trim(coverage["state"])) == by_year["reading_state"]) & (coverage["year"] == by_year["reading_year"])
    hours = F.coalesce(F.col("quarters"), F.lit(0)) / 4.0
    covered = F.col("total_customers") * F.col("coverage_pct") / 100
    any_hours = F.col("quarters") > 0
    return coverage.join(by_year, same, "left").select(
        coverage["state"],
        coverage["year"],
        hours.alias("customer_hours_out"),
        covered.alias("covered_customers"),
        F.try_divide(hours, covered).alias("hours_out_per_customer"),
        F.when(any_hours, F.col("worst.event_date")).alias("worst_date"),
        F.when(any_hours, -F.col("worst.less") / F.col("quarters")).alias("worst_date_share"),
    )
