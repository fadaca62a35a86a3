"""Typing of raw text fields: counts, coordinates and reading times.

Raw feeds are dirty, so every parse returns NULL instead of failing the job
(Spark's ``try_`` forms under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading-time layouts tried after the ISO-8601 reading, in priority order.
TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy"]

# ISO-8601: a year, a month, a date, or a date and time with optional fraction and offset.
_ISO_TIME = (
    r"\A[0-9]{4}(-[0-9]{2}(-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?)?)?\z"
)

# An integer literal: optional sign, then decimal digits only.
_STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """A 64-bit integer only when the text is a sign and digits within range.

    This is how a declared integer field of a CSV file reads: spaces,
    thousands separators, decimals, exponents and overflow all give NULL.
    """
    return F.when(text.rlike(_STRICT_INTEGER), text.try_cast("bigint"))


def is_integer_misfit(text: Column) -> Column:
    """True when non-empty text does not read as a declared 64-bit integer."""
    return text.isNotNull() & (text != F.lit("")) & strict_long(text).isNull()


def lenient_count(c: Column) -> Column:
    """Customers out from a count as delivered by utilities.

    Removes every thousands separator, ignores surrounding whitespace and
    reads the rest as a signed 64-bit integer; anything else is NULL.
    Integral input passes through unchanged.
    """
    return F.trim(F.replace(c.cast("string"), F.lit(","), F.lit(""))).try_cast("bigint")


def decimal_number(c: Column) -> Column:
    """A coordinate as double, NULL when the text is not a number."""
    return c.cast("string").try_cast("double")


def _time_in_layout(text: Column, layout: str) -> Column:
    """The time that text in a fixed layout gives, NULL for other text.

    Reading text in the wrong layout is slow, as Spark raises and catches an error for each
    value. Text that lacks one of the layout's separators is therefore not tried.
    """
    possible = text.contains(":") if ":" in layout else ~text.contains(":")
    return F.when(possible & text.contains("-" if "-" in layout else "/"), F.try_to_timestamp(text, F.lit(layout)))


def reading_time(c: Column) -> Column:
    """UTC timestamp of a reading: ISO-8601 first, then the fixed layouts.

    The first layout that fits the whole text wins. Impossible dates,
    two-digit years and extra seconds after ``H:mm`` give NULL. The session
    time zone must be UTC, so text without an offset is read as UTC.
    """
    text = c.cast("string")
    # Spark's own reading also takes bare times, padded text and zone names, which are no reading times.
    attempts = [F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(text))] + [_time_in_layout(text, fmt) for fmt in TIME_FORMATS]
    return F.coalesce(*attempts)
