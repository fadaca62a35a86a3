"""Names, declared schemas and fixed parameters shared by every job.

Column names double as the public table layout: the raw feeds, the cleaned
readings table, the county-day table and the risk score table all use the
names defined here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw outage feed: the five fields of a collection-run CSV file, as declared at ingest.
RAW_OUTAGE_SCHEMA = T.StructType(
    [
        T.StructField("fips_code", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("sum", T.LongType(), True),
        T.StructField("run_start_time", T.StringType(), True),
    ]
)

RESCUE_COLUMN = "_rescued_data"

BRONZE_COLUMNS = [
    "fips_code",
    "county",
    "state",
    "sum",
    "run_start_time",
    RESCUE_COLUMN,
    "source_file",
    "processing_time",
]

# Accepted input column names per cleaned field, highest priority first.
FIELD_ALIASES = {
    "fips_code": ["fips_code", "FIPS", "fips", "county_fips"],
    "timestamp": ["run_start_time", "event_timestamp", "Run Start Time", "timestamp", "date", "Date"],
    "state": ["state", "State", "STATE"],
    "county": ["county", "County", "COUNTY", "county_name"],
    "customers_out": ["customers_out", "Customers Out", "customers_out_count", "outage_count", "sum"],
    "latitude": ["latitude", "Latitude", "lat"],
    "longitude": ["longitude", "Longitude", "lon", "lng"],
    "utility": ["utility", "Utility", "provider", "Provider"],
}

CLEAN_COLUMNS = [
    "event_timestamp",
    "event_date",
    "fips_code",
    "state",
    "county",
    "customers_out",
    "latitude",
    "longitude",
    "utility",
    "source_file",
    "processing_time",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("fips_code", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("customers_out", T.LongType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("utility", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("processing_time", T.StringType(), True),
    ]
)

# Reasons a reading is dropped by cleaning, in the order they are tested.
REJECT_REASONS = ["missing_state", "missing_county", "bad_time", "negative_count"]

COUNTY_DAY_KEYS = ["event_date", "fips_code", "state", "county"]

COUNTY_DAY_COLUMNS = COUNTY_DAY_KEYS + [
    "outage_observations",
    "avg_customers_out",
    "max_customers_out",
    "total_customers_out",
    "avg_latitude",
    "avg_longitude",
    "major_outage",
]

COUNTY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("fips_code", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("outage_observations", T.LongType(), True),
        T.StructField("avg_customers_out", T.DoubleType(), True),
        T.StructField("max_customers_out", T.LongType(), True),
        T.StructField("total_customers_out", T.LongType(), True),
        T.StructField("avg_latitude", T.DoubleType(), True),
        T.StructField("avg_longitude", T.DoubleType(), True),
        T.StructField("major_outage", T.IntegerType(), True),
    ]
)

MAJOR_OUTAGE_THRESHOLD = 5000
HIGH_RISK_THRESHOLD = 0.70

# The four day measures, then the fourteen calendar and history features.
DAY_MEASURES = [
    "outage_observations",
    "avg_customers_out",
    "max_customers_out",
    "total_customers_out",
]
HISTORY_FEATURES = [
    "event_month",
    "event_day_of_week",
    "previous_major_outage",
    "previous_max_customers_out",
    "previous_avg_customers_out",
    "previous_total_customers_out",
    "previous_outage_observations",
    "rolling_3_day_max_customers_out",
    "rolling_3_day_avg_customers_out",
    "rolling_3_day_major_outages",
    "rolling_7_day_max_customers_out",
    "rolling_7_day_avg_customers_out",
    "rolling_7_day_major_outages",
    "days_since_previous_observation",
]
SCORING_FEATURES = DAY_MEASURES + HISTORY_FEATURES

FEATURE_SETS = {
    "outage_only": DAY_MEASURES,
    "temporal_history": SCORING_FEATURES,
}
MODEL_NAMES = ["logistic_regression", "random_forest"]

TARGET = "next_day_major_outage"

# Review thresholds for the precision/recall sweep.
REVIEW_THRESHOLDS = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95]

TIME_STRATEGY = "time_based_holdout"
STRATIFIED_STRATEGY = "stratified_random_fallback"
TEST_FRACTION = 0.2
SPLIT_SEED = 261

# Random forest settings: trees, depth, rows per leaf.
FOREST_TREES = 150
FOREST_DEPTH = 10
FOREST_MIN_LEAF = 5
LOGISTIC_MAX_ITER = 1000

SCORING_DISABLED_URI = "model_scoring_disabled"

CLASS_NAMES = {0: "No Major Outage", 1: "Major Outage"}

RISK_SCORE_COLUMNS = COUNTY_DAY_KEYS + SCORING_FEATURES + [
    "major_outage",
    "risk_probability",
    "high_risk_flag",
    "model_uri",
]
