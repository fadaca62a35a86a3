"""Column expressions: text standardisation, parsing, calendar and ratios."""

from countyrisk.functions.calendar import day_of_week, event_month, month_start
from countyrisk.functions.parsing import (
    decimal_number,
    is_integer_misfit,
    lenient_count,
    reading_time,
    strict_long,
)
from countyrisk.functions.text import normalize_county, normalize_fips, normalize_state

__all__ = [
    "day_of_week",
    "decimal_number",
    "event_month",
    "is_integer_misfit",
    "lenient_count",
    "month_start",
    "normalize_county",
    "normalize_fips",
    "normalize_state",
    "reading_time",
    "strict_long",
]
