"""DuckDB statements of what the batch jobs return, used as independent tests.

Each constant is one query over the raw tables registered as views under
their own names (``outage_readings``, ``provider_readings``,
``coverage_history``, ``holdout_predictions``). They restate the cleaning,
rollup, history and metric rules in plain SQL, without sharing any code with
the Spark jobs, so comparing the two catches mistakes in either.
"""

from __future__ import annotations

from countyrisk.schema import REVIEW_THRESHOLDS


def _reading_time(t: str) -> str:
    """UTC timestamp of a reading-time text (ISO first, then fixed layouts)."""
    iso = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"
    offset = r"([+-])(\d{2}):?(\d{2})$"
    base = f"try_cast(regexp_replace({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"
    minutes = (
        f"(CASE WHEN regexp_matches({t}, '{offset}') THEN "
        f"(CASE WHEN regexp_extract({t}, '{offset}', 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(regexp_extract({t}, '{offset}', 2) AS INTEGER) * 60 + CAST(regexp_extract({t}, '{offset}', 3) AS INTEGER)) "
        f"ELSE 0 END)"
    )
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({t}, '{iso}') THEN {base} - to_minutes(CAST({minutes} AS BIGINT)) END, "
        f"CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M') END, "
        f"CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y') END)"
    )


def _county(c: str) -> str:
    words = f"string_split(lower(trim({c}, ' ')), ' ')"
    titled = f"array_to_string(list_transform({words}, lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
    return f"regexp_replace({titled}, '\\s+County$', '')"


def _state(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _strict_count(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) END"


def _lenient_count(c: str) -> str:
    stripped = f"replace({c}, ',', '')"
    return f"CASE WHEN regexp_full_match({stripped}, '\\s*[+-]?[0-9]+\\s*') THEN try_cast(trim({stripped}) AS BIGINT) END"


# Every line of both feeds, standardised, with the first validity rule it fails.
ANNOTATED_LINES = f"""
SELECT *,
  CASE WHEN state IS NULL THEN 'missing_state'
       WHEN county IS NULL THEN 'missing_county'
       WHEN event_date IS NULL THEN 'bad_time'
       WHEN customers_out < 0 THEN 'negative_count' END AS reason
FROM (
  SELECT feed, source_file, landed_at, fips_text, state_text, county_text, time_text, count_text, rescued,
         fips_text AS fips_code, {_state('state_text')} AS state, {_county('county_text')} AS county,
         customers_out, latitude, longitude, utility,
         ts AS event_timestamp, CAST(ts AS DATE) AS event_date
  FROM (
    SELECT 'outage_readings' AS feed, source_file, landed_at, fips_code AS fips_text, state AS state_text,
           county AS county_text, run_start_time AS time_text, sum AS count_text,
           (sum IS NOT NULL AND sum <> '' AND ({_strict_count('sum')}) IS NULL) AS rescued,
           {_strict_count('sum')} AS customers_out,
           CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS VARCHAR) AS utility,
           {_reading_time('run_start_time')} AS ts
    FROM outage_readings
    UNION ALL
    SELECT 'provider_readings', source_file, landed_at, FIPS, State, county_name, timestamp, customers_out_count,
           false, {_lenient_count('customers_out_count')},
           try_cast(lat AS DOUBLE), try_cast(lng AS DOUBLE), provider,
           {_reading_time('timestamp')}
    FROM provider_readings
  )
)
"""

COUNTY_DAYS = f"""
SELECT event_date, fips_code, state, county,
  count(*) AS outage_observations,
  avg(customers_out) AS avg_customers_out,
  max(customers_out) AS max_customers_out,
  CAST(sum(customers_out) AS BIGINT) AS total_customers_out,
  avg(latitude) AS avg_latitude,
  avg(longitude) AS avg_longitude,
  CAST(max(customers_out) >= 5000 AS INTEGER) AS major_outage
FROM ({ANNOTATED_LINES})
WHERE reason IS NULL AND fips_code IS NOT NULL
GROUP BY ALL
"""

COUNTY_DAY_ROLLUP_SQL = COUNTY_DAYS

STATE_SUMMARY_SQL = f"""
SELECT state, count(DISTINCT fips_code) AS counties_observed, count(*) AS county_day_records,
  avg(major_outage) AS major_outage_rate, avg(avg_customers_out) AS avg_customers_out,
  max(max_customers_out) AS worst_observed_outage
FROM ({COUNTY_DAYS}) GROUP BY state
"""


def _history(days_sql: str) -> str:
    w = "PARTITION BY fips_code ORDER BY event_date, state, county"
    return f"""
SELECT *,
  CAST(month(event_date) AS INTEGER) AS event_month,
  CAST(isodow(event_date) - 1 AS INTEGER) AS event_day_of_week,
  lag(major_outage) OVER ({w}) AS previous_major_outage,
  lag(max_customers_out) OVER ({w}) AS previous_max_customers_out,
  lag(avg_customers_out) OVER ({w}) AS previous_avg_customers_out,
  lag(total_customers_out) OVER ({w}) AS previous_total_customers_out,
  lag(outage_observations) OVER ({w}) AS previous_outage_observations,
  max(max_customers_out) OVER ({w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3_day_max_customers_out,
  avg(avg_customers_out) OVER ({w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3_day_avg_customers_out,
  CAST(sum(major_outage) OVER ({w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS BIGINT) AS rolling_3_day_major_outages,
  max(max_customers_out) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_day_max_customers_out,
  avg(avg_customers_out) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_day_avg_customers_out,
  CAST(sum(major_outage) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS rolling_7_day_major_outages,
  CAST(event_date - lag(event_date) OVER ({w}) AS INTEGER) AS days_since_previous_observation,
  lead(major_outage) OVER ({w}) AS next_day_major_outage
FROM ({days_sql})
"""


KEYS = "event_date, fips_code, state, county"
HISTORY = (
    "event_month, event_day_of_week, previous_major_outage, previous_max_customers_out, "
    "previous_avg_customers_out, previous_total_customers_out, previous_outage_observations, "
    "rolling_3_day_max_customers_out, rolling_3_day_avg_customers_out, rolling_3_day_major_outages, "
    "rolling_7_day_max_customers_out, rolling_7_day_avg_customers_out, rolling_7_day_major_outages, "
    "days_since_previous_observation"
)
MEASURES = "outage_observations, avg_customers_out, max_customers_out, total_customers_out"


def _filled(cols: str) -> str:
    return ", ".join(f"coalesce({c.strip()}, 0) AS {c.strip()}" for c in cols.split(","))


CALENDAR_FEATURES_SQL = f"SELECT {KEYS}, event_month, event_day_of_week FROM ({_history(COUNTY_DAYS)})"
LAG_FEATURES_SQL = (
    f"SELECT {KEYS}, previous_major_outage, previous_max_customers_out, previous_avg_customers_out, "
    f"previous_total_customers_out, previous_outage_observations FROM ({_history(COUNTY_DAYS)})"
)
ROLLING_3_DAY_FEATURES_SQL = (
    f"SELECT {KEYS}, rolling_3_day_max_customers_out, rolling_3_day_avg_customers_out, "
    f"rolling_3_day_major_outages FROM ({_history(COUNTY_DAYS)})"
)
ROLLING_7_DAY_FEATURES_SQL = (
    f"SELECT {KEYS}, rolling_7_day_max_customers_out, rolling_7_day_avg_customers_out, "
    f"rolling_7_day_major_outages FROM ({_history(COUNTY_DAYS)})"
)
OBSERVATION_GAPS_SQL = f"SELECT {KEYS}, days_since_previous_observation FROM ({_history(COUNTY_DAYS)})"
SCORING_FEATURES_SQL = f"SELECT {KEYS}, {MEASURES}, {_filled(HISTORY)}, major_outage FROM ({_history(COUNTY_DAYS)})"

COMPLETE_CASE_DAYS = (
    f"SELECT {KEYS}, {MEASURES}, major_outage FROM ({COUNTY_DAYS}) "
    "WHERE outage_observations IS NOT NULL AND avg_customers_out IS NOT NULL AND max_customers_out IS NOT NULL "
    "AND total_customers_out IS NOT NULL AND major_outage IS NOT NULL"
)
COMPLETE_CASE_DAYS_SQL = COMPLETE_CASE_DAYS
NEXT_DAY_LABELS_SQL = (
    f"SELECT {KEYS}, major_outage, next_day_major_outage FROM ({_history(COMPLETE_CASE_DAYS)}) "
    "WHERE next_day_major_outage IS NOT NULL"
)
TRAINING_SET_TEMPORAL_HISTORY_SQL = (
    f"SELECT {KEYS}, {MEASURES}, {_filled(HISTORY)}, next_day_major_outage FROM ({_history(COMPLETE_CASE_DAYS)}) "
    "WHERE next_day_major_outage IS NOT NULL"
)
TRAINING_SET_OUTAGE_ONLY_SQL = (
    f"SELECT {KEYS}, {MEASURES}, next_day_major_outage FROM ({_history(COMPLETE_CASE_DAYS)}) "
    "WHERE next_day_major_outage IS NOT NULL"
)

MONTHLY_STATE_MAJOR_RATE_SQL = f"""
SELECT state, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS county_day_records,
  count(*) FILTER (WHERE major_outage = 1) AS major_days, avg(major_outage) AS major_outage_rate
FROM ({COUNTY_DAYS}) GROUP BY ALL
"""

TOTAL_RECORDS_PROCESSED_SQL = f"""
SELECT CAST(coalesce(sum(outage_observations), 0) AS BIGINT) AS total_records, count(*) AS county_day_records,
  count(DISTINCT fips_code) AS counties, min(event_date) AS first_date, max(event_date) AS last_date
FROM ({COUNTY_DAYS})
"""

MAJOR_OUTAGE_RATE_OVER_TIME_SQL = f"""
SELECT event_date AS period, count(*) AS county_day_records, avg(major_outage) AS major_outage_rate
FROM ({COUNTY_DAYS}) GROUP BY ALL
"""

STATE_YEAR_COVERAGE_SQL = f"""
SELECT d.state, d.year, d.county_day_records, d.major_outage_rate, d.avg_customers_out, d.worst_observed_outage,
  c.coverage_pct, c.total_customers
FROM (
  SELECT state, CAST(year(event_date) AS INTEGER) AS year, count(*) AS county_day_records,
    avg(major_outage) AS major_outage_rate, avg(avg_customers_out) AS avg_customers_out,
    max(max_customers_out) AS worst_observed_outage
  FROM ({COUNTY_DAYS}) GROUP BY ALL
) d
LEFT JOIN coverage_history c ON upper(trim(c.state, ' ')) = d.state AND c.year = d.year
"""

TOP_COUNTIES_BY_SEVERITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY worst_observed_outage DESC, fips_code, state, county) AS INTEGER) AS rank,
  state, fips_code, county, worst_observed_outage
FROM (SELECT state, fips_code, county, max(max_customers_out) AS worst_observed_outage
      FROM ({COUNTY_DAYS}) GROUP BY ALL)
WHERE worst_observed_outage IS NOT NULL
ORDER BY rank LIMIT 10
"""

RESCUED_READINGS_SQL = f"""
SELECT source_file, landed_at, fips_code, county, state, sum AS sum_text, run_start_time
FROM outage_readings
WHERE sum IS NOT NULL AND sum <> '' AND ({_strict_count('sum')}) IS NULL
"""

REJECTED_READINGS_SQL = f"""
SELECT feed, source_file, fips_text, state_text, county_text, time_text, count_text, reason
FROM ({ANNOTATED_LINES}) WHERE reason IS NOT NULL
"""

READING_REJECTION_SUMMARY_SQL = f"""
SELECT feed, source_file, min(landed_at) AS landed_at, count(*) AS lines,
  count(*) FILTER (WHERE rescued) AS rescued_lines,
  count(*) FILTER (WHERE reason IS NULL) AS kept_lines,
  count(*) FILTER (WHERE reason = 'missing_state') AS missing_state,
  count(*) FILTER (WHERE reason = 'missing_county') AS missing_county,
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'negative_count') AS negative_count
FROM ({ANNOTATED_LINES}) GROUP BY feed, source_file
"""

PARSE_READING_TIMES_SQL = f"""
SELECT time_text, {_reading_time('time_text')} AS event_timestamp,
  CAST({_reading_time('time_text')} AS DATE) AS event_date, lines
FROM (
  SELECT time_text, count(*) AS lines FROM (
    SELECT run_start_time AS time_text FROM outage_readings
    UNION ALL SELECT timestamp FROM provider_readings)
  GROUP BY time_text)
"""

PARSE_OUTAGE_COUNTS_SQL = f"""
SELECT feed, count_text, customers_out, (customers_out IS NULL OR customers_out >= 0) AS kept, lines FROM (
  SELECT 'outage_readings' AS feed, sum AS count_text, {_strict_count('sum')} AS customers_out, count(*) AS lines
  FROM outage_readings GROUP BY sum
  UNION ALL
  SELECT 'provider_readings', customers_out_count, {_lenient_count('customers_out_count')}, count(*)
  FROM provider_readings GROUP BY customers_out_count)
"""

STANDARDIZE_LOCATIONS_SQL = f"""
SELECT field, raw_text,
  CASE WHEN field = 'state' THEN {_state('raw_text')} ELSE {_county('raw_text')} END AS clean_text, lines
FROM (
  SELECT field, raw_text, count(*) AS lines FROM (
    SELECT 'state' AS field, state AS raw_text FROM outage_readings
    UNION ALL SELECT 'county', county FROM outage_readings
    UNION ALL SELECT 'state', State FROM provider_readings
    UNION ALL SELECT 'county', county_name FROM provider_readings)
  GROUP BY field, raw_text)
"""

FIPS_NAME_CONFLICTS_SQL = f"""
SELECT fips_code, count(*) AS name_variants, CAST(sum(n) AS BIGINT) AS readings,
  arg_min(state, (-n, state, county)) AS most_common_state,
  arg_min(county, (-n, state, county)) AS most_common_county
FROM (SELECT fips_code, state, county, count(*) AS n FROM ({ANNOTATED_LINES})
      WHERE reason IS NULL AND fips_code IS NOT NULL GROUP BY ALL)
GROUP BY fips_code HAVING count(*) >= 2
"""

REPEATED_READING_LINES_SQL = """
SELECT feed, source_file, lines, distinct_lines, lines - distinct_lines AS repeated_lines FROM (
  SELECT 'outage_readings' AS feed, source_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines
  FROM (SELECT source_file, count(*) AS n FROM outage_readings
        GROUP BY fips_code, county, state, sum, run_start_time, source_file, landed_at)
  GROUP BY source_file
  UNION ALL
  SELECT 'provider_readings', source_file, CAST(sum(n) AS BIGINT), count(*)
  FROM (SELECT source_file, count(*) AS n FROM provider_readings
        GROUP BY FIPS, county_name, State, customers_out_count, timestamp, lat, lng, provider, source_file, landed_at)
  GROUP BY source_file)
WHERE lines > distinct_lines
"""

REVISED_COUNTY_DAYS_SQL = f"""
SELECT event_date, fips_code, state, county, count(DISTINCT source_file) AS files,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS readings
FROM ({ANNOTATED_LINES})
WHERE reason IS NULL AND fips_code IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
"""

# Held-out prediction metrics.

CANDIDATE_ORDER = (
    "(CASE feature_set WHEN 'outage_only' THEN 0 WHEN 'temporal_history' THEN 1 ELSE 100 END) * 2 + "
    "(CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 ELSE 100 END)"
)

ROC_AUC_SQL = """
SELECT run_id, feature_set, model_name,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (sum(CASE WHEN y = 1 THEN avg_rank ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y))
  END AS roc_auc
FROM (
  SELECT run_id, feature_set, model_name, next_day_major_outage AS y,
    rank() OVER (PARTITION BY run_id ORDER BY risk_probability)
      + (count(*) OVER (PARTITION BY run_id, risk_probability) - 1) / 2.0 AS avg_rank
  FROM holdout_predictions)
GROUP BY ALL
"""

AVERAGE_PRECISION_SQL = """
SELECT run_id, feature_set, model_name,
  CASE WHEN max(p) > 0 THEN sum(CASE WHEN pos > 0 THEN (pos / p) * (tp / (tp + fp)) ELSE 0 END) END AS average_precision
FROM (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY run_id) AS p
  FROM (SELECT run_id, feature_set, model_name, risk_probability,
          count(*) FILTER (WHERE next_day_major_outage = 1) AS pos,
          count(*) FILTER (WHERE next_day_major_outage = 0) AS neg
        FROM holdout_predictions GROUP BY ALL)
  WINDOW w AS (PARTITION BY run_id ORDER BY risk_probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
GROUP BY ALL
"""

_DEFAULT_COUNTS = """
SELECT run_id, feature_set, model_name,
  count(*) FILTER (WHERE risk_probability > 0.5 AND next_day_major_outage = 1) AS true_positives,
  count(*) FILTER (WHERE risk_probability > 0.5 AND next_day_major_outage = 0) AS false_positives,
  count(*) FILTER (WHERE risk_probability <= 0.5 AND next_day_major_outage = 1) AS false_negatives,
  count(*) FILTER (WHERE risk_probability <= 0.5 AND next_day_major_outage = 0) AS true_negatives
FROM holdout_predictions GROUP BY ALL
"""

DEFAULT_THRESHOLD_METRICS_SQL = f"""
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM (
  SELECT run_id, feature_set, model_name, true_positives, false_positives, false_negatives, true_negatives,
    CASE WHEN true_positives + false_positives > 0 THEN true_positives / (true_positives + false_positives) ELSE 0.0 END AS precision,
    CASE WHEN true_positives + false_negatives > 0 THEN true_positives / (true_positives + false_negatives) ELSE 0.0 END AS recall
  FROM ({_DEFAULT_COUNTS}))
"""

_THRESHOLDS = ", ".join(f"(CAST({t!r} AS DOUBLE))" for t in REVIEW_THRESHOLDS)

THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, feature_set, model_name, threshold, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  flagged_count, true_positives, false_positives
FROM (
  SELECT *, CASE WHEN flagged_count > 0 THEN true_positives / flagged_count ELSE 0.0 END AS precision,
    CASE WHEN positives > 0 THEN true_positives / positives ELSE 0.0 END AS recall
  FROM (
    SELECT h.run_id, h.feature_set, h.model_name, t.threshold,
      count(*) FILTER (WHERE h.risk_probability >= t.threshold) AS flagged_count,
      count(*) FILTER (WHERE h.risk_probability >= t.threshold AND h.next_day_major_outage = 1) AS true_positives,
      count(*) FILTER (WHERE h.risk_probability >= t.threshold AND h.next_day_major_outage = 0) AS false_positives,
      count(*) FILTER (WHERE h.next_day_major_outage = 1) AS positives
    FROM holdout_predictions h, (VALUES {_THRESHOLDS}) AS t(threshold)
    GROUP BY ALL))
"""

BEST_THRESHOLD_SQL = f"""
SELECT run_id, feature_set, model_name, threshold, precision, recall, f1, flagged_count, true_positives, false_positives
FROM ({THRESHOLD_SWEEP_SQL})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(f1, 12) DESC, round(precision, 12) DESC,
                                                         round(recall, 12) DESC, threshold) = 1
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT a.feature_set, a.model_name, a.roc_auc, p.average_precision, d.f1, d.precision, d.recall,
  b.threshold AS best_threshold, b.f1 AS best_threshold_f1, b.precision AS best_threshold_precision,
  b.recall AS best_threshold_recall, a.run_id
FROM ({ROC_AUC_SQL}) a
JOIN ({AVERAGE_PRECISION_SQL}) p USING (run_id)
JOIN ({DEFAULT_THRESHOLD_METRICS_SQL}) d USING (run_id)
JOIN ({BEST_THRESHOLD_SQL}) b USING (run_id)
ORDER BY b.f1 DESC, {CANDIDATE_ORDER.replace('feature_set', 'a.feature_set').replace('model_name', 'a.model_name')}
"""

BEST_MODEL_SQL = f"""
SELECT model_name AS best_model_name, feature_set AS best_feature_set, run_id AS best_model_run_id,
  best_threshold AS selected_threshold, roc_auc AS best_roc_auc, average_precision AS best_average_precision,
  best_threshold_f1
FROM ({MODEL_LEADERBOARD_SQL})
ORDER BY round(best_threshold_f1, 12) DESC, {CANDIDATE_ORDER}
LIMIT 1
"""

CONFUSION_MATRIX_SQL = f"""
SELECT c.run_id, a.actual_label, a.predicted_label,
  CASE WHEN a.actual_label = 0 AND a.predicted_label = 0 THEN c.true_negatives
       WHEN a.actual_label = 0 THEN c.false_positives
       WHEN a.predicted_label = 0 THEN c.false_negatives
       ELSE c.true_positives END AS rows
FROM ({_DEFAULT_COUNTS}) c
JOIN ({BEST_MODEL_SQL}) w ON c.run_id = w.best_model_run_id,
  (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS a(actual_label, predicted_label)
"""

HIGH_RISK_FLAGS_SQL = """
SELECT run_id, fips_code, event_date, risk_probability,
  CAST(risk_probability >= CAST(0.7 AS DOUBLE) AS INTEGER) AS high_risk_flag
FROM holdout_predictions
"""

STATEMENTS = {
    "county_day_rollup": COUNTY_DAY_ROLLUP_SQL,
    "state_summary": STATE_SUMMARY_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_3_day_features": ROLLING_3_DAY_FEATURES_SQL,
    "rolling_7_day_features": ROLLING_7_DAY_FEATURES_SQL,
    "observation_gaps": OBSERVATION_GAPS_SQL,
    "scoring_features": SCORING_FEATURES_SQL,
    "complete_case_days": COMPLETE_CASE_DAYS_SQL,
    "next_day_labels": NEXT_DAY_LABELS_SQL,
    "training_set_temporal_history": TRAINING_SET_TEMPORAL_HISTORY_SQL,
    "training_set_outage_only": TRAINING_SET_OUTAGE_ONLY_SQL,
    "monthly_state_major_rate": MONTHLY_STATE_MAJOR_RATE_SQL,
    "total_records_processed": TOTAL_RECORDS_PROCESSED_SQL,
    "major_outage_rate_over_time": MAJOR_OUTAGE_RATE_OVER_TIME_SQL,
    "state_year_coverage": STATE_YEAR_COVERAGE_SQL,
    "top_counties_by_severity": TOP_COUNTIES_BY_SEVERITY_SQL,
    "roc_auc": ROC_AUC_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "default_threshold_metrics": DEFAULT_THRESHOLD_METRICS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "best_model": BEST_MODEL_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "high_risk_flags": HIGH_RISK_FLAGS_SQL,
}

# Training rows, the time split and what is derived from it.

TRAINING_ROWS = f"""
SELECT {KEYS}, {MEASURES}, {_filled(HISTORY)}, next_day_major_outage FROM ({_history(COMPLETE_CASE_DAYS)})
WHERE next_day_major_outage IS NOT NULL
"""

TIME_SPLIT = f"""
SELECT r.*, CASE WHEN r.event_date < c.cutoff THEN 'train' ELSE 'test' END AS split, c.cutoff AS split_date,
  'time_based_holdout' AS validation_strategy
FROM ({TRAINING_ROWS}) r,
  (SELECT event_date AS cutoff FROM (
     SELECT event_date, row_number() OVER (ORDER BY event_date) - 1 AS pos, count(*) OVER () AS n
     FROM (SELECT DISTINCT event_date FROM ({TRAINING_ROWS})))
   WHERE pos = CAST(floor(n * 0.8) AS BIGINT)) c
"""

TIME_HOLDOUT_SPLIT_SQL = (
    f"SELECT {KEYS}, next_day_major_outage, split, split_date, validation_strategy FROM ({TIME_SPLIT})"
)

SPLIT_CLASS_COVERAGE_SQL = f"""
SELECT s.split, coalesce(t.rows, 0) AS rows, coalesce(t.classes, 0) AS classes,
  (SELECT min(coalesce(classes, 0)) < 2 FROM (
     SELECT s2.split, t2.classes FROM (VALUES ('train'), ('test')) s2(split)
     LEFT JOIN (SELECT split, count(DISTINCT next_day_major_outage) AS classes FROM ({TIME_SPLIT}) GROUP BY split) t2
     USING (split))) AS fallback_needed
FROM (VALUES ('train'), ('test')) s(split)
LEFT JOIN (SELECT split, count(*) AS rows, count(DISTINCT next_day_major_outage) AS classes
           FROM ({TIME_SPLIT}) GROUP BY split) t USING (split)
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT g.split, g.next_day_major_outage, coalesce(c.rows, 0) AS rows
FROM (SELECT * FROM (VALUES ('all'), ('train'), ('test')) a(split), (VALUES (0), (1)) b(next_day_major_outage)) g
LEFT JOIN (
  SELECT split, next_day_major_outage, count(*) AS rows FROM ({TIME_SPLIT}) GROUP BY ALL
  UNION ALL
  SELECT 'all', next_day_major_outage, count(*) FROM ({TIME_SPLIT}) GROUP BY ALL
) c USING (split, next_day_major_outage)
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT k.next_day_major_outage, coalesce(c.rows, 0) AS rows,
  CASE WHEN coalesce(c.rows, 0) > 0 THEN (SELECT count(*) FROM ({TIME_SPLIT}) WHERE split = 'train') / (2.0 * c.rows) END AS weight
FROM (VALUES (0), (1)) k(next_day_major_outage)
LEFT JOIN (SELECT next_day_major_outage, count(*) AS rows FROM ({TIME_SPLIT}) WHERE split = 'train' GROUP BY ALL) c
USING (next_day_major_outage)
"""

_ALL_FEATURES = [c.strip() for c in (MEASURES + ", " + HISTORY).split(",")]

FEATURE_STANDARDIZATION_SQL = " UNION ALL ".join(
    f"SELECT '{fs}' AS feature_set, '{c}' AS feature, {i + 1} AS position, "
    f"avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 ELSE stddev_pop({c}) END AS scale "
    f"FROM ({TIME_SPLIT}) WHERE split = 'train'"
    for fs, cols in (("outage_only", _ALL_FEATURES[:4]), ("temporal_history", _ALL_FEATURES))
    for i, c in enumerate(cols)
)

RISK_SCORES_DISABLED_SQL = (
    f"SELECT {KEYS}, {MEASURES}, {_filled(HISTORY)}, major_outage, CAST(NULL AS DOUBLE) AS risk_probability, "
    f"CAST(NULL AS INTEGER) AS high_risk_flag, 'model_scoring_disabled' AS model_uri FROM ({_history(COUNTY_DAYS)})"
)

THRESHOLD_METRICS_EXPORT_SQL = f"""
SELECT feature_set, model_name, threshold, precision, recall, f1, flagged_count, true_positives, false_positives
FROM ({THRESHOLD_SWEEP_SQL})
"""

RUN_RESULTS_SQL = f"""
SELECT run_id, model_name, feature_set, 'time_based_holdout' AS validation_strategy,
  (SELECT min(event_date) FROM holdout_predictions) AS split_date, 'next_day_major_outage' AS prediction_target,
  CASE feature_set WHEN 'outage_only' THEN '{",".join(_ALL_FEATURES[:4])}'
                   WHEN 'temporal_history' THEN '{",".join(_ALL_FEATURES)}' END AS feature_cols,
  best_threshold AS selected_threshold, roc_auc, average_precision, f1, precision, recall,
  best_threshold_f1, best_threshold_precision, best_threshold_recall
FROM ({MODEL_LEADERBOARD_SQL})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT CAST(true_positives AS DOUBLE) tp, CAST(false_positives AS DOUBLE) fp,
         CAST(false_negatives AS DOUBLE) fn, CAST(true_negatives AS DOUBLE) tn
  FROM ({_DEFAULT_COUNTS}) d JOIN ({BEST_MODEL_SQL}) w ON d.run_id = w.best_model_run_id),
m AS (
  SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END r0,
            CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END r1,
            tp + fp + fn + tn AS total FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END f1,
            (tp + tn) / total AS acc FROM m)
SELECT 'No Major Outage' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, tn + fp AS support FROM f
UNION ALL SELECT 'Major Outage', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, acc FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / total, (r0 * (tn + fp) + r1 * (tp + fn)) / total,
  (f0 * (tn + fp) + f1 * (tp + fn)) / total, total FROM f
"""

STATEMENTS.update(
    {
        "time_holdout_split": TIME_HOLDOUT_SPLIT_SQL,
        "split_class_coverage": SPLIT_CLASS_COVERAGE_SQL,
        "class_distribution": CLASS_DISTRIBUTION_SQL,
        "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
        "feature_standardization": FEATURE_STANDARDIZATION_SQL,
        "risk_scores_disabled": RISK_SCORES_DISABLED_SQL,
        "threshold_metrics_export": THRESHOLD_METRICS_EXPORT_SQL,
        "run_results": RUN_RESULTS_SQL,
        "classification_report": CLASSIFICATION_REPORT_SQL,
    }
)

MAJOR_OUTAGE_SPELLS_SQL = f"""
SELECT fips_code, min(event_date) AS spell_start, max(event_date) AS spell_end, CAST(count(*) AS INTEGER) AS days,
  max(peak) AS peak_customers_out, CAST(sum(total) AS BIGINT) AS total_customers_out
FROM (
  SELECT *, event_date - CAST(row_number() OVER (PARTITION BY fips_code ORDER BY event_date) AS INTEGER) AS run
  FROM (SELECT fips_code, event_date, max(major_outage) AS major, max(max_customers_out) AS peak,
               sum(total_customers_out) AS total
        FROM ({COUNTY_DAYS}) GROUP BY fips_code, event_date)
  WHERE major = 1)
GROUP BY fips_code, run
"""

STATEMENTS["major_outage_spells"] = MAJOR_OUTAGE_SPELLS_SQL

PROVIDER_COUNTY_SHARE_SQL = f"""
SELECT event_date, fips_code, state, county, utility, readings, customers_out,
  CAST(customers_out AS DOUBLE) / nullif(CAST(sum(customers_out) OVER (PARTITION BY event_date, fips_code, state, county) AS DOUBLE), 0)
    AS share_of_county_day
FROM (SELECT event_date, fips_code, state, county, utility, count(*) AS readings,
             CAST(sum(customers_out) AS BIGINT) AS customers_out
      FROM ({ANNOTATED_LINES})
      WHERE feed = 'provider_readings' AND reason IS NULL AND fips_code IS NOT NULL
      GROUP BY event_date, fips_code, state, county, utility)
"""

STATEMENTS["provider_county_share"] = PROVIDER_COUNTY_SHARE_SQL

STATE_DISTURBANCES_SQL = f"""
WITH readings AS MATERIALIZED (
  SELECT lpad(trim(fips_code, ' '), 5, '0') AS code, state, county, event_timestamp, utility, customers_out
  FROM ({ANNOTATED_LINES}) WHERE reason IS NULL AND regexp_full_match(trim(fips_code, ' '), '[0-9]{{1,5}}')
), names AS (
  SELECT code, state FROM (SELECT code, state, county, count(*) AS n FROM readings GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, state, county) = 1
), reports AS (
  SELECT DISTINCT code, event_timestamp AS t, utility, customers_out AS out FROM readings WHERE customers_out IS NOT NULL
), counts AS (
  SELECT state, t, sum(out) AS out FROM reports JOIN names USING (code) GROUP BY ALL
), estimates AS (
  SELECT c.state, t, out * 100 / coalesce(coverage_pct, 100.0) AS out
  FROM counts c LEFT JOIN coverage_history h
    ON upper(trim(h.state)) = c.state AND h.year <= year(t) AND coverage_pct > 0 AND coverage_pct <= 100
  QUALIFY row_number() OVER (PARTITION BY c.state, t ORDER BY h.year DESC NULLS LAST, coverage_pct DESC) = 1
), marked AS (
  SELECT *, coalesce(lag(out) OVER w > 50000 AND t - lag(t) OVER w <= INTERVAL 15 MINUTES, false) AS goes_on
  FROM estimates WINDOW w AS (PARTITION BY state ORDER BY t)
), runs AS (
  SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY state ORDER BY t) AS run FROM marked WHERE out > 50000
), found AS (
  SELECT state, min(t) AS started_at, max(t) + INTERVAL 15 MINUTES AS ended_at, max(out) AS peak_customers_out
  FROM runs GROUP BY state, run HAVING max(t) - min(t) >= INTERVAL 45 MINUTES
)
SELECT *,
  (SELECT min(t) FROM estimates e WHERE e.state = f.state AND t >= started_at AND t < ended_at AND out = peak_customers_out) AS peak_at,
  (SELECT count(DISTINCT code) FROM reports r JOIN names n USING (code)
   WHERE n.state = f.state AND t >= started_at AND t < ended_at AND out > 0) AS counties
FROM found f
"""

STATEMENTS["state_disturbances"] = STATE_DISTURBANCES_SQL
