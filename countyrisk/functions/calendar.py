"""Calendar parts of a county-day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_month(d: Column) -> Column:
    """Month number, 1 to 12."""
    return F.month(d)


def day_of_week(d: Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(d)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
