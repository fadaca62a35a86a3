"""Calendar and history features of county-days, and the next-day label.

History is taken over a county's observed rows: within each fips_code, rows
are ordered by event_date, then state, then county, and "previous" means the
rows immediately before in that order, however many calendar days apart.

All window columns share one partitioning and ordering, so Spark plans a
single shuffle on fips_code, one sort and one window operator for all of
them. A county has at most one row per day and spelling, so a window
partition is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from countyrisk.functions.calendar import day_of_week, event_month
from countyrisk.schema import (
    COUNTY_DAY_KEYS,
    DAY_MEASURES,
    FEATURE_SETS,
    HISTORY_FEATURES,
    SCORING_FEATURES,
    TARGET,
)


def county_order() -> WindowSpec:
    """Each county's rows in observation order, ties broken by spelling."""
    return Window.partitionBy("fips_code").orderBy("event_date", "state", "county")


def calendar_columns() -> list:
    return [
        event_month(F.col("event_date")).alias("event_month"),
        day_of_week(F.col("event_date")).alias("event_day_of_week"),
    ]


def lag_columns(w: WindowSpec) -> list:
    return [
        F.lag("major_outage").over(w).alias("previous_major_outage"),
        F.lag("max_customers_out").over(w).alias("previous_max_customers_out"),
        F.lag("avg_customers_out").over(w).alias("previous_avg_customers_out"),
        F.lag("total_customers_out").over(w).alias("previous_total_customers_out"),
        F.lag("outage_observations").over(w).alias("previous_outage_observations"),
    ]


def rolling_columns(w: WindowSpec, rows: int) -> list:
    """Largest maximum, mean of daily means and count of major days over the
    ``rows`` previous rows; the current row is not part of the frame."""
    frame = w.rowsBetween(-rows, -1)
    prefix = f"rolling_{rows}_day"
    return [
        F.max("max_customers_out").over(frame).alias(f"{prefix}_max_customers_out"),
        F.avg("avg_customers_out").over(frame).alias(f"{prefix}_avg_customers_out"),
        F.sum("major_outage").over(frame).alias(f"{prefix}_major_outages"),
    ]


def gap_column(w: WindowSpec):
    return F.datediff(F.col("event_date"), F.lag("event_date").over(w)).alias(
        "days_since_previous_observation"
    )


def history_columns(w: WindowSpec) -> list:
    """Features 5-18 in scoring order."""
    return calendar_columns() + lag_columns(w) + rolling_columns(w, 3) + rolling_columns(w, 7) + [gap_column(w)]


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL by 0 in the given numeric columns, keeping their types."""
    types = dict(df.dtypes)
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns}
    return df.withColumns(filled)


def add_history(days: DataFrame) -> DataFrame:
    """County-days with the 14 calendar and history features, NULLs kept."""
    return days.select("*", *history_columns(county_order()))


def scoring_features(days: DataFrame) -> DataFrame:
    """Keys, the 18 scoring features and the day's flag, for every county-day.

    Day measures stay as they are (possibly NULL); features 5-18 are
    computed over all county-days and then zero-filled.
    """
    featured = add_history(days)
    featured = zero_fill(featured, HISTORY_FEATURES)
    return featured.select(*COUNTY_DAY_KEYS, *SCORING_FEATURES, "major_outage")


def complete_case_days(days: DataFrame) -> DataFrame:
    """County-days usable for training: all four measures and the flag present."""
    required = DAY_MEASURES + ["major_outage"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return days.where(cond).select(*COUNTY_DAY_KEYS, *required)


def next_day_labels(complete_days: DataFrame) -> DataFrame:
    """Each complete county-day with the next observed day's flag.

    A county's last row has no next day and is dropped.
    """
    w = county_order()
    labelled = complete_days.select(
        *COUNTY_DAY_KEYS, "major_outage", F.lead("major_outage").over(w).alias(TARGET)
    )
    return labelled.where(F.col(TARGET).isNotNull())


def training_rows(days: DataFrame, label_date: str | None = None) -> DataFrame:
    """Labelled training rows with all 18 features, and the label's own date if that column is named.

    Features are computed over complete county-days only, so a dropped day
    is never a previous row; unlabelled rows are then dropped and features
    5-18 zero-filled. The history and the label share one window.
    """
    w = county_order()
    dated = [F.lead("event_date").over(w).alias(label_date)] if label_date else []
    complete = complete_case_days(days)
    featured = complete.select(
        *COUNTY_DAY_KEYS,
        *DAY_MEASURES,
        *history_columns(w),
        F.lead("major_outage").over(w).alias(TARGET),
        *dated,
    )
    featured = featured.where(F.col(TARGET).isNotNull())
    featured = zero_fill(featured, HISTORY_FEATURES)
    return featured.select(*COUNTY_DAY_KEYS, *SCORING_FEATURES, TARGET, *([label_date] if label_date else []))


def training_set(days: DataFrame, feature_set: str) -> DataFrame:
    """Training rows restricted to one feature set's columns."""
    rows = training_rows(days)
    return rows.select(*COUNTY_DAY_KEYS, *FEATURE_SETS[feature_set], TARGET)
