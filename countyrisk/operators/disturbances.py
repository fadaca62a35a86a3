"""State-wide disturbances: times at which much of a state was without power.

The feeds don't cover every customer, and cover more of them each year, so counts are
scaled up by the coverage known at the time before they are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.operators.county_codes import county_names, distinct_reports

#: Customers out from which a disturbance has to be reported officially.
REPORTABLE_CUSTOMERS = 50_000


def coverage_periods(coverage: DataFrame) -> DataFrame:
    """The years for which each usable coverage figure is the latest one known.

    ``from_year`` is included, ``until_year`` isn't; it is NULL for the newest figure.
    Figures outside (0, 100] are unusable. Of several for one year the largest counts.
    """
    usable = coverage.where((F.col("coverage_pct") > 0) & (F.col("coverage_pct") <= 100))
    yearly = usable.groupBy(F.upper(F.trim("state")).alias("state"), F.col("year").alias("from_year")).agg(
        F.max("coverage_pct").alias("coverage_pct")
    )
    next_year = F.lead("from_year").over(Window.partitionBy("state").orderBy("from_year"))
    return yearly.withColumn("until_year", next_year)


def state_estimates(readings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Estimated customers out per state and reading time, with the counties that had any.

    Readings are summed before coverage is looked up, so the lookup sees one row per
    state and time, however many readings a state has. States without a usable
    figure up to that year count as fully covered.
    """
    # At most 100,000 five-digit codes.
    states = F.broadcast(county_names(readings).select("fips_code", "state"))
    counts = distinct_reports(readings).join(states, "fips_code").groupBy("state", "event_timestamp").agg(
        F.sum("customers_out").alias("counted"),
        F.collect_set(F.when(F.col("customers_out") > 0, F.col("fips_code"))).alias("counties"),
    )
    known = coverage_periods(coverage).withColumnRenamed("state", "covered_state")
    year = F.year("event_timestamp")
    latest = (
        (F.col("state") == F.col("covered_state"))
        & (year >= F.col("from_year"))
        & (F.col("until_year").isNull() | (year < F.col("until_year")))
    )
    estimate = F.col("counted") * 100 / F.coalesce("coverage_pct", F.lit(100.0))
    return counts.join(known, latest, "left").select("state", "event_timestamp", estimate.alias("customers_out"), "counties")


def state_disturbances(readings: DataFrame, coverage: DataFrame, above: float = REPORTABLE_CUSTOMERS) -> DataFrame:
    """Runs of at least an hour in which a state's estimate stays above ``above``.

    A run ends when an estimate is not above it or no reading follows within 15
    minutes. Its last reading stands for a quarter hour.
    """
    in_time = Window.partitionBy("state").orderBy("event_timestamp")
    quarter = F.expr("INTERVAL 15 MINUTES")
    high = F.col("customers_out") > above
    goes_on = F.lag(high).over(in_time) & (F.lag("event_timestamp").over(in_time) + quarter >= F.col("event_timestamp"))
    started = state_estimates(readings, coverage).withColumn("starts", ~F.coalesce(goes_on, F.lit(False))).where(high)
    runs = started.withColumn("run", F.sum(F.col("starts").cast("long")).over(in_time))
    by_run = runs.withColumn("code", F.explode_outer("counties")).groupBy("state", "run").agg(
        F.min("event_timestamp").alias("started_at"),
        (F.max("event_timestamp") + quarter).alias("ended_at"),
        F.min(F.struct((-F.col("customers_out")).alias("less"), "event_timestamp")).alias("peak"),
        F.count_distinct("code").alias("counties"),
    )
    long_enough = F.col("ended_at") >= F.col("started_at") + F.expr("INTERVAL 1 HOUR")
    return by_run.where(long_enough).select(
        "state",
        "started_at",
        "ended_at",
        (-F.col("peak.less")).alias("peak_customers_out"),
        F.col("peak.event_timestamp").alias("peak_at"),
        "counties",
    )
