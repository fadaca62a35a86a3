"""Summaries of county-days and risk scores for reporting.

Each summary is one grouped aggregation; Spark combines partial aggregates
before the shuffle, so the shuffled volume is bounded by the number of
groups, not by the number of county-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.functions.calendar import month_start
from countyrisk.operators.ordering import broadcast_if_small, global_rank

# coverage_history holds one row per state and year; 60 states over 2014-2022 stay well below this.
COVERAGE_ROWS_BOUND = 10_000


def _day_measures() -> list:
    return [
        F.avg("major_outage").alias("major_outage_rate"),
        F.avg("avg_customers_out").alias("avg_customers_out"),
        F.max("max_customers_out").alias("worst_observed_outage"),
    ]


def state_summary(days: DataFrame) -> DataFrame:
    """Per state: distinct counties (exact), county-days, major rate, mean daily
    average and worst outage."""
    return days.groupBy("state").agg(
        F.count_distinct("fips_code").alias("counties_observed"),
        F.count(F.lit(1)).alias("county_day_records"),
        *_day_measures(),
    )


def state_summary_approx(days: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """State summary with the distinct county count estimated by HyperLogLog++.

    The sketch is merged per state, so memory per group is fixed whatever
    the number of counties; the estimate does not depend on row order.
    """
    return days.groupBy("state").agg(
        F.approx_count_distinct("fips_code", rsd=relative_sd).cast("bigint").alias("counties_observed"),
        F.count(F.lit(1)).alias("county_day_records"),
        *_day_measures(),
    )


def county_rankings(scores: DataFrame) -> DataFrame:
    """Per state, FIPS and county of the risk score table: observed days, major
    rate, mean daily average, worst outage and mean risk probability.

    The stored table has no rank and no order; see ``county_risk_ranking``.
    """
    return scores.groupBy("state", "fips_code", "county").agg(
        F.count(F.lit(1)).alias("observed_days"),
        *_day_measures(),
        F.avg("risk_probability").alias("avg_risk_probability"),
    )


def state_year_coverage(days: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per state and year of the county-days, beside the covered customer share.

    Coverage rows are matched on trimmed, upper-cased state and year; the
    coverage table is fixed-size, so it is broadcast after a size check.
    """
    yearly = days.groupBy("state", F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("county_day_records"), *_day_measures()
    )
    cov = coverage.select(
        F.upper(F.trim("state")).alias("__cov_state"),
        F.col("year").cast("int").alias("__cov_year"),
        F.col("coverage_pct").cast("double").alias("coverage_pct"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
    )
    cov = broadcast_if_small(cov, COVERAGE_ROWS_BOUND)
    joined = yearly.join(
        cov,
        (yearly["state"] == cov["__cov_state"]) & (yearly["year"] == cov["__cov_year"]),
        "left",
    )
    return joined.select(
        "state",
        F.col("year").cast("int").alias("year"),
        "county_day_records",
        "major_outage_rate",
        "avg_customers_out",
        "worst_observed_outage",
        "coverage_pct",
        "total_customers",
    )


def monthly_state_major_rate(days: DataFrame) -> DataFrame:
    """Per state and month: county-days, major county-days and their share."""
    return days.groupBy("state", month_start(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("county_day_records"),
        F.count_if(F.col("major_outage") == 1).alias("major_days"),
        F.avg("major_outage").alias("major_outage_rate"),
    )


def total_records_processed(days: DataFrame) -> DataFrame:
    """Exactly one row: readings rolled up, county-days, counties and date range."""
    return days.agg(
        F.coalesce(F.sum("outage_observations"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("county_day_records"),
        F.count_distinct("fips_code").alias("counties"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def major_outage_rate_over_time(days: DataFrame, grain: str = "day") -> DataFrame:
    """Share of major county-days per day or per month."""
    if grain not in ("day", "month"):
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    period = F.col("event_date") if grain == "day" else month_start(F.col("event_date"))
    return days.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("county_day_records"),
        F.avg("major_outage").alias("major_outage_rate"),
    )


def _top_k(rankings: DataFrame, value: str, order_value, k: int, columns: list[str]) -> DataFrame:
    """The k rows with the largest value, NULLs left out, ties by FIPS, state, county.

    ``orderBy(...).limit(k)`` plans a per-partition top-k followed by one
    merge of k rows per partition, so no full sort or single-task window.
    """
    order = [order_value.desc(), F.col("fips_code").asc(), F.col("state").asc(), F.col("county").asc()]
    top = rankings.where(F.col(value).isNotNull()).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_counties_by_severity(rankings: DataFrame, k: int = 10) -> DataFrame:
    """Top k counties by worst observed outage."""
    return _top_k(
        rankings,
        "worst_observed_outage",
        F.col("worst_observed_outage"),
        k,
        ["state", "fips_code", "county", "worst_observed_outage"],
    )


def top_counties_by_risk(rankings: DataFrame, k: int = 10) -> DataFrame:
    """Top k counties by mean risk probability, compared at 9 decimals."""
    return _top_k(
        rankings,
        "avg_risk_probability",
        F.round("avg_risk_probability", 9),
        k,
        ["state", "fips_code", "county", "avg_risk_probability"],
    )


def county_risk_ranking(rankings: DataFrame) -> DataFrame:
    """Every county ranked by mean risk (9 decimals), then by worst outage.

    NULLs sort after all values; equal rows share a rank and the next rank
    skips. Ranked over distinct (risk, worst) keys in quantile buckets, so no
    single task sees all counties.
    """
    keyed = rankings.withColumn("__neg_risk", -F.round("avg_risk_probability", 9))
    ranked = global_rank(keyed, "__neg_risk", ["worst_observed_outage"])
    return ranked.select(
        "rank",
        "state",
        "fips_code",
        "county",
        "avg_risk_probability",
        "worst_observed_outage",
        "major_outage_rate",
        "observed_days",
    )


def major_outage_spells(days: DataFrame) -> DataFrame:
    """Runs of calendar-consecutive major-outage days per county.

    Spellings of one county on one date are folded first (the date is major
    when any spelling is). Consecutive major dates share ``date - row
    number``, so each run is one group of that key; the window is per county
    and bounded by the calendar span.
    """
    per_date = days.groupBy("fips_code", "event_date").agg(
        F.max("major_outage").alias("major"),
        F.max("max_customers_out").alias("peak"),
        F.sum("total_customers_out").alias("total"),
    )
    major = per_date.where(F.col("major") == 1)
    w = Window.partitionBy("fips_code").orderBy("event_date")
    keyed = major.withColumn("__run", F.date_sub(F.col("event_date"), F.row_number().over(w)))
    spells = keyed.groupBy("fips_code", "__run").agg(
        F.min("event_date").alias("spell_start"),
        F.max("event_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak_customers_out"),
        F.sum("total").cast("bigint").alias("total_customers_out"),
    )
    return spells.select("fips_code", "spell_start", "spell_end", "days", "peak_customers_out", "total_customers_out")


def provider_county_share(utility_readings: DataFrame) -> DataFrame:
    """Per county-day and utility of the per-utility feed: readings, customers
    out summed over the day's snapshots, and that sum's share of the
    county-day's total.

    Readings are summed per utility first (partial aggregation), so the
    share window only sees one row per utility of a county-day.
    """
    keyed = utility_readings.where(
        F.col("fips_code").isNotNull() & F.col("state").isNotNull() & F.col("county").isNotNull()
    )
    per_utility = keyed.groupBy("event_date", "fips_code", "state", "county", "utility").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("customers_out").alias("customers_out"),
    )
    day = Window.partitionBy("event_date", "fips_code", "state", "county")
    total = F.sum("customers_out").over(day)
    return per_utility.select(
        "event_date",
        "fips_code",
        "state",
        "county",
        "utility",
        "readings",
        "customers_out",
        F.try_divide(F.col("customers_out").cast("double"), total.cast("double")).alias("share_of_county_day"),
    )
