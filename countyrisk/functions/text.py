"""Standardisation of location text.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing "County" word preceded by whitespace (after title-casing).
_COUNTY_SUFFIX = r"\s+County$"


def normalize_state(c: Column) -> Column:
    """Trim spaces at both ends and upper-case. Abbreviations stay as they are."""
    return F.upper(F.trim(c))


def normalize_fips(c: Column) -> Column:
    """FIPS text is kept as delivered; only the type is fixed to string."""
    return c.cast("string")


def normalize_county(c: Column) -> Column:
    """Trim spaces, title-case each space-separated word, drop one trailing "County".

    Tabs are not trimmed and an all-space name becomes the empty string, so
    names that differ only in those details stay distinct.
    """
    return F.regexp_replace(F.initcap(F.trim(c)), _COUNTY_SUFFIX, "")
