"""Cleaning of raw readings into standardised readings.

Cleaning is name-adaptive: each output field is read from the first of its
accepted column names that the input has (decided once per schema, when the
plan is built), or is a typed NULL when none is present. The same functions
serve batch DataFrames and streams; every line is typed, filtered and
projected in place, so cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyrisk.functions.parsing import decimal_number, lenient_count, reading_time
from countyrisk.functions.text import normalize_county, normalize_fips, normalize_state
from countyrisk.schema import BRONZE_COLUMNS, CLEAN_COLUMNS, FIELD_ALIASES, RAW_OUTAGE_SCHEMA
from countyrisk.sources.ingest import apply_declared_schema

_NULL_TYPES = {
    "fips_code": T.StringType(),
    "timestamp": T.StringType(),
    "state": T.StringType(),
    "county": T.StringType(),
    "customers_out": T.StringType(),
    "latitude": T.StringType(),
    "longitude": T.StringType(),
    "utility": T.StringType(),
}

# Names that no feed uses, for the typed time and count of a line.
_TYPED = ("_typed_reading_time", "_typed_customers_out")


def resolve_alias(df: DataFrame, names: list[str], null_type: T.DataType) -> Column:
    """The first of ``names`` present in ``df`` (case-sensitive), else a typed NULL."""
    for name in names:
        if name in df.columns:
            return F.col(f"`{name}`")
    return F.lit(None).cast(null_type)


def resolve_aliases(df: DataFrame) -> dict[str, Column]:
    """Raw column of every cleaned field, picked from the accepted names."""
    return {
        field: resolve_alias(df, names, _NULL_TYPES[field]) for field, names in FIELD_ALIASES.items()
    }


def reject_reason(state: Column, county: Column, event_date: Column, customers_out: Column) -> Column:
    """First validity rule a cleaned reading fails, NULL when it is kept.

    State, county and date must be present; an empty county is present.
    Counts may be NULL or zero but not negative.
    """
    return (
        F.when(state.isNull(), F.lit("missing_state"))
        .when(county.isNull(), F.lit("missing_county"))
        .when(event_date.isNull(), F.lit("bad_time"))
        .when(customers_out < 0, F.lit("negative_count"))
    )


def standardize(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All cleaned fields and the reject reason, for every input row.

    ``keep`` names input columns to carry along unchanged (for example the
    raw text of a line, for quarantine tables); they must not share a name
    with a cleaned field.
    """
    raw = resolve_aliases(df)
    state = normalize_state(raw["state"])
    county = normalize_county(raw["county"])
    # Lines are dropped by their time and count. Spark would read both texts again for the lines
    # that stay, as it filters before it projects; values from a generator are read once.
    typed = F.struct(reading_time(raw["timestamp"]), lenient_count(raw["customers_out"]))
    df = df.select("*", F.inline(F.array(typed)).alias(*_TYPED))
    event_timestamp, customers_out = (F.col(c) for c in _TYPED)
    event_date = F.to_date(event_timestamp)
    source_file = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
    processing_time = (
        F.col("processing_time")
        if "processing_time" in df.columns
        else F.current_timestamp().cast("string")
    )
    cleaned = [
        event_timestamp.alias("event_timestamp"),
        event_date.alias("event_date"),
        normalize_fips(raw["fips_code"]).alias("fips_code"),
        state.alias("state"),
        county.alias("county"),
        customers_out.alias("customers_out"),
        decimal_number(raw["latitude"]).alias("latitude"),
        decimal_number(raw["longitude"]).alias("longitude"),
        raw["utility"].cast("string").alias("utility"),
        source_file.cast("string").alias("source_file"),
        processing_time.cast("string").alias("processing_time"),
    ]
    kept = [F.col(f"`{c}`") for c in (keep or [])]
    # A name is missing when its raw text is, so dropping lines needs no cleaned names.
    reason = reject_reason(raw["state"], raw["county"], event_date, customers_out)
    return df.select(*cleaned, *kept, reason.alias("reject_reason"))


def clean_readings(df: DataFrame) -> DataFrame:
    """Standardised readings that pass the validity rules (11 columns).

    Works on the raw outage table, on the per-utility feed and on streams of
    either. Repeated lines stay repeated.
    """
    return standardize(df).where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def bronze_from_lines(lines: DataFrame) -> DataFrame:
    """Raw-table rows from stored outage lines, typed as file ingest types them.

    The count text is read as the declared 64-bit integer; text that does not
    fit is rescued. Stored lines already carry their source file.
    """
    names = [f.name for f in RAW_OUTAGE_SCHEMA.fields]
    extra = [c for c in ("source_file",) if c in lines.columns]
    typed = apply_declared_schema(lines.select(*names, *extra), RAW_OUTAGE_SCHEMA)
    if "source_file" not in typed.columns:
        typed = typed.withColumn("source_file", F.lit(None).cast("string"))
    typed = typed.withColumn("processing_time", F.current_timestamp().cast("string"))
    return typed.select(*BRONZE_COLUMNS)


def clean_outage_lines(lines: DataFrame) -> DataFrame:
    """Cleaned readings of the county outage feed, read from stored lines."""
    return clean_readings(bronze_from_lines(lines))


def clean_provider_lines(lines: DataFrame) -> DataFrame:
    """Cleaned readings of the per-utility feed, read from stored lines."""
    return clean_readings(lines)


def cleaned_both_feeds(outage_lines: DataFrame, provider_lines: DataFrame) -> DataFrame:
    """Cleaned readings of both feeds in one DataFrame (no shuffle)."""
    return clean_outage_lines(outage_lines).unionByName(clean_provider_lines(provider_lines))
