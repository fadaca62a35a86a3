"""Evaluation jobs over stored held-out predictions of candidate models.

They read a predictions table (one row per candidate and county-day) and
produce the comparison tables used to choose a model and a review
threshold, plus the records kept for each candidate run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyrisk.operators import calibration, metrics
from countyrisk.operators.scoring import flag_high_risk, parse_threshold, stated_class_probability
from countyrisk.schema import FEATURE_SETS, HIGH_RISK_THRESHOLD, TARGET, TIME_STRATEGY
from countyrisk.session import new_run_dir, workspace_dir
from countyrisk.sources import tables
from countyrisk.sources.sinks import export_csv, overwrite_table

SWEEP_COLUMNS = [
    "threshold",
    "precision",
    "recall",
    "f1",
    "flagged_count",
    "true_positives",
    "false_positives",
]

SWEEP_CSV_SCHEMA = T.StructType(
    [
        T.StructField("threshold", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("flagged_count", T.LongType()),
        T.StructField("true_positives", T.LongType()),
        T.StructField("false_positives", T.LongType()),
    ]
)


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.holdout_predictions(spark, tables_dir)


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of each candidate's held-out probabilities."""
    return metrics.roc_auc(_holdout(spark, tables_dir))


def average_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of each candidate as a step sum over distinct scores."""
    return metrics.average_precision(_holdout(spark, tables_dir))


def binned_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC of each candidate from at most 1,000 ordered score bins."""
    return metrics.binned_roc_auc(_holdout(spark, tables_dir))


def default_threshold_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 at each candidate's default prediction."""
    return metrics.default_threshold_metrics(_holdout(spark, tables_dir))


def threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and flag counts of each candidate at the eleven review thresholds."""
    return metrics.threshold_sweep(_holdout(spark, tables_dir))


def best_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's review threshold: best F1, then precision, then recall."""
    return metrics.best_threshold(metrics.threshold_sweep(_holdout(spark, tables_dir)))


def model_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comparison row per candidate, best review-threshold F1 first."""
    return metrics.model_leaderboard(_holdout(spark, tables_dir))


def best_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate and its selected review threshold."""
    return metrics.best_model(metrics.model_leaderboard(_holdout(spark, tables_dir)))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged metrics of the winner at its default prediction."""
    preds = _holdout(spark, tables_dir)
    winner = metrics.best_model(metrics.model_leaderboard(preds))
    return metrics.classification_report(metrics.winner_predictions(preds, winner))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual by predicted class counts of the winner at its default prediction."""
    preds = _holdout(spark, tables_dir)
    winner = metrics.best_model(metrics.model_leaderboard(preds))
    return metrics.confusion_matrix(metrics.winner_predictions(preds, winner))


def feature_cols_text() -> F.Column:
    """The feature set's columns joined by commas, in scoring order."""
    expr = F.lit(None).cast("string")
    for name, cols in FEATURE_SETS.items():
        expr = F.when(F.col("feature_set") == name, F.lit(",".join(cols))).otherwise(expr)
    return expr


def run_records(leaderboard: DataFrame, validation_strategy: str, split_date) -> DataFrame:
    """Parameters and metrics of each candidate run, one row per run_id."""
    return leaderboard.select(
        "run_id",
        "model_name",
        "feature_set",
        F.lit(validation_strategy).alias("validation_strategy"),
        F.lit(split_date).cast("date").alias("split_date"),
        F.lit(TARGET).alias("prediction_target"),
        feature_cols_text().alias("feature_cols"),
        F.col("best_threshold").alias("selected_threshold"),
        "roc_auc",
        "average_precision",
        "f1",
        "precision",
        "recall",
        "best_threshold_f1",
        "best_threshold_precision",
        "best_threshold_recall",
    )


def store_run_records(records: DataFrame, path: str) -> DataFrame:
    """Upsert run records keyed by run_id and return the stored rows of these runs.

    The table is partitioned by run_id and written with dynamic partition
    overwrite, so recording a run again replaces its row and leaves other
    runs alone.
    """
    columns = records.columns
    (
        records.repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    stored = records.sparkSession.read.parquet(path)
    ids = records.select("run_id").distinct()
    return stored.join(ids, "run_id", "left_semi").select(*columns)


def run_results_job(spark: SparkSession, tables_dir: str, results_path: str | None = None) -> DataFrame:
    """Record each candidate's parameters and metrics in the run results table."""
    preds = _holdout(spark, tables_dir)
    split_date = preds.agg(F.min("event_date")).first()[0]
    records = run_records(metrics.model_leaderboard(preds), TIME_STRATEGY, split_date)
    path = results_path or f"{workspace_dir(spark)}/tables/run_results"
    return store_run_records(records, path)


def export_threshold_tables(sweep: DataFrame, path: str) -> DataFrame:
    """Write each candidate's sweep as headered CSV, one folder per feature set
    and model, and return what the files hold."""
    export_csv(sweep.select("feature_set", "model_name", *SWEEP_COLUMNS), path, ["feature_set", "model_name"])
    spark = sweep.sparkSession
    back = (
        spark.read.schema(SWEEP_CSV_SCHEMA)
        .option("header", "true")
        .option("basePath", path)
        .csv(path)
    )
    return back.select("feature_set", "model_name", *SWEEP_COLUMNS)


def threshold_metrics_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Headered CSV threshold tables per feature set and model."""
    sweep = metrics.threshold_sweep(_holdout(spark, tables_dir))
    path = output_dir or f"{new_run_dir(spark, 'exports')}/threshold_metrics"
    return export_threshold_tables(sweep, path)


def high_risk_flags(predictions: DataFrame, threshold_text: str | float | None = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Flag each prediction at or above the high-risk threshold."""
    threshold = parse_threshold(threshold_text)
    return predictions.select(
        "run_id",
        "fips_code",
        "event_date",
        "risk_probability",
        flag_high_risk(F.col("risk_probability"), threshold).alias("high_risk_flag"),
    )


def high_risk_flags_job(spark: SparkSession, tables_dir: str, threshold_text: str = "0.70") -> DataFrame:
    """Flags of stored predictions at or above the high-risk threshold (text, default 0.70)."""
    return high_risk_flags(_holdout(spark, tables_dir), threshold_text)


def calibrated_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real odds of a major outage behind each candidate's probabilities.

    The calibration steps are stored beside the counts, for use in scoring.
    """
    run_dir = new_run_dir(spark, "calibration")
    counts = overwrite_table(calibration.score_counts(tables.holdout_predictions(spark, tables_dir)), f"{run_dir}/counts")
    steps = overwrite_table(calibration.fit_calibration(counts), f"{run_dir}/steps")
    return calibration.calibrate(counts, steps)


def positive_class_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class 1's probability in every stored model output, or why there is none."""
    checked = stated_class_probability(F.col("classes"), F.col("probabilities")).alias("checked")
    rows = tables.model_outputs(spark, tables_dir).select("model_id", "fips_code", "event_date", checked)
    return rows.select("model_id", "fips_code", "event_date", F.col("checked.probability").alias("positive_class_probability"), "checked.problem")
