"""Training, evaluation and scoring jobs for next-day major-outage risk.

The training job builds labelled rows from county-days, splits them in time
(falling back to a stratified split when a side lacks a class), fits the
four candidates with MLlib, evaluates them on the held-out rows with the
same metric operators used for stored predictions, and records models,
threshold tables, run records, the winner and its report. The split is
written once and read back, so the four fits reuse it without recomputing
the features; only counts, scaling statistics and metric rows reach the
driver.
"""

from __future__ import annotations

from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyrisk.operators import history, metrics, models, splits
from countyrisk.operators.scoring import risk_scores
from countyrisk.plans.daily import county_days
from countyrisk.plans.evaluation import export_threshold_tables, run_records, store_run_records
from countyrisk.schema import (
    COUNTY_DAY_KEYS,
    FEATURE_SETS,
    HIGH_RISK_THRESHOLD,
    MODEL_NAMES,
    TARGET,
    TIME_STRATEGY,
)
from countyrisk.session import new_run_dir
from countyrisk.sources.sinks import overwrite_table

SPLIT_COLUMNS = [*COUNTY_DAY_KEYS, TARGET, "split", "split_date", "validation_strategy"]
LOGISTIC_ROWS_PER_TASK = 250_000
# Each partition sends statistics of all tree nodes in every pass of a forest, so large
# inputs get larger partitions, not more of them.
ROWS_PER_PARTITION = 5_000
SMALL_PARTITIONS = 24
MOST_ROWS_PER_PARTITION = 250_000
# A forest that is fitted in parts has passes enough for few, even larger partitions.
FEWEST_PART_PARTITIONS = 4
MOST_ROWS_PER_PART_PARTITION = 1_000_000


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows, stored once: finding a split needs them more than once."""
    return overwrite_table(history.training_rows(county_days(spark, tables_dir)), new_run_dir(spark, "training-rows"))


def time_split_rows(rows: DataFrame) -> DataFrame:
    """Training rows tagged by the time hold-out split."""
    return splits.time_holdout_split(rows, splits.time_cutoff(rows))


def time_holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows split in time: about the last fifth of dates is held out."""
    rows = labelled_rows(spark, tables_dir)
    return time_split_rows(rows).select(*SPLIT_COLUMNS)


def split_class_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes on each side of the time split and whether to fall back."""
    rows = labelled_rows(spark, tables_dir)
    return splits.split_class_coverage(time_split_rows(rows))


def stratified_holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hold-out of a fifth of each label class."""
    rows = labelled_rows(spark, tables_dir)
    return splits.stratified_holdout_split(rows).select(*SPLIT_COLUMNS)


def class_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label class, overall and on each side of the time split."""
    rows = labelled_rows(spark, tables_dir)
    return splits.class_distribution(time_split_rows(rows))


def _time_train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_rows(spark, tables_dir)
    return time_split_rows(rows).where(F.col("split") == "train")


def balanced_class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the time split's training rows."""
    return splits.class_weights(_time_train_rows(spark, tables_dir))


def feature_standardization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centring and scaling statistics of the training rows, per feature set."""
    return models.feature_standardization(_time_train_rows(spark, tables_dir))


@dataclass
class PreparedSplit:
    """Training rows with their split, stored once for all fits."""

    rows: DataFrame
    strategy: str
    split_date: object

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def prepare_split(days: DataFrame, run_dir: str, allow_fallback: bool = True) -> PreparedSplit:
    """Build labelled rows, split them and store the split under ``run_dir``."""
    rows = overwrite_table(history.training_rows(days), f"{run_dir}/training_rows")
    cutoff = splits.time_cutoff(rows)
    split = splits.time_holdout_split(rows, cutoff)
    strategy, split_date = TIME_STRATEGY, cutoff
    if allow_fallback and splits.needs_fallback(split):
        split = splits.stratified_holdout_split(rows)
        strategy, split_date = split.select("validation_strategy").first()[0], None
    stored = overwrite_table(split, f"{run_dir}/split")
    return PreparedSplit(stored, strategy, split_date)


def fit_partitions(rows: int) -> int:
    """Partitions of the training rows: small ones up to a fixed number, which then grow to their full size first."""
    return max(1, min(SMALL_PARTITIONS, -(-rows // ROWS_PER_PARTITION)), -(-rows // MOST_ROWS_PER_PARTITION))


def part_partitions(rows: int) -> int:
    """Partitions of the training rows for forests that are fitted in parts."""
    return max(FEWEST_PART_PARTITIONS, -(-rows // MOST_ROWS_PER_PART_PARTITION))


def parts_at_once(cores: int, partitions: int) -> int:
    """Parts to fit side by side: half as many again as the cores can take, as each part pauses between its passes."""
    return max(1, 3 * cores // (2 * partitions))


def _fit(model_name: str, train: DataFrame, columns: list[str], weights: dict[int, float], pool: Executor) -> PipelineModel:
    if model_name == "logistic_regression":
        return models.fit_logistic(train, columns, weights)
    if model_name == "random_forest":
        return models.fit_forest(train, columns, weights, pool=pool)
    raise ValueError(f"unknown model {model_name!r}")


@dataclass
class FittedCandidate:
    feature_set: str
    model_name: str
    run_id: str
    model: PipelineModel
    model_path: str


def fit_candidates(
    prepared: PreparedSplit,
    models_dir: str,
    feature_sets: list[str] | None = None,
    model_names: list[str] | None = None,
    parallel_fits: int = 4,
) -> list[FittedCandidate]:
    """Fit and save each candidate: feature sets in order, then models in order.

    The training rows are kept in memory (spilling to disk) for the iterative
    fits; a lost block is recomputed from the stored split. A forest draws its
    samples by partition and position, so rows are placed and sorted by their
    keys, in a number of partitions that follows from their count: the same rows
    give the same forest on any cluster. The fits are independent, so they are
    submitted from parallel threads: logistic iterations are many small
    jobs, and running candidates side by side keeps the executors busy.
    The parts of large forests also run side by side, but only as many as the cores can
    take, so that their working data stays in memory. They read a copy of the rows in few
    partitions, as each partition's statistics of all tree nodes cost time in every pass.
    Results keep the fitting order.
    """
    rows = prepared.train.count()
    partitions = fit_partitions(rows)

    def placed(number: int) -> DataFrame:
        sorted_rows = prepared.train.repartition(number, *COUNTY_DAY_KEYS).sortWithinPartitions(*COUNTY_DAY_KEYS)
        return sorted_rows.persist(StorageLevel.MEMORY_AND_DISK)

    in_parts = len(models.forest_parts(rows)) > 1
    train = placed(partitions)
    forest_train = placed(part_partitions(rows)) if in_parts else train
    plan = [(fs, mn) for fs in (feature_sets or list(FEATURE_SETS)) for mn in (model_names or MODEL_NAMES)]
    try:
        weights = models.balanced_weights(train)
        # Each logistic iteration is one aggregation job over few columns, so its tasks take more rows.
        lr_parts = max(1, min(partitions, -(-rows // LOGISTIC_ROWS_PER_TASK)))
        inputs = {"logistic_regression": train.coalesce(lr_parts), "random_forest": forest_train}

        def fit_one(candidate: tuple[str, str]) -> FittedCandidate:
            fs, mn = candidate
            run_id = models.run_id_for(fs, mn, prepared.strategy, prepared.split_date, models_dir)
            model = _fit(mn, inputs.get(mn, train), FEATURE_SETS[fs], weights, parts)
            path = f"{models_dir}/{run_id}"
            model.write().overwrite().save(path)
            return FittedCandidate(fs, mn, run_id, model, path)

        at_once = parts_at_once(train.sparkSession.sparkContext.defaultParallelism, part_partitions(rows))
        with ThreadPoolExecutor(at_once) as parts, ThreadPoolExecutor(max(1, min(len(plan), parallel_fits))) as pool:
            fitted = list(pool.map(fit_one, plan))
    finally:
        train.unpersist()
        forest_train.unpersist()
    return fitted


def candidate_predictions(prepared: PreparedSplit, fitted: list[FittedCandidate], keep: tuple[str, ...] = ()) -> DataFrame:
    """Held-out predictions of every candidate in one DataFrame; ``keep`` names more columns of the rows."""
    test = prepared.test
    parts = []
    for c in fitted:
        pred = models.predict(c.model, test, [*COUNTY_DAY_KEYS, TARGET, *keep])
        parts.append(
            pred.select(
                F.lit(c.run_id).alias("run_id"),
                F.lit(c.feature_set).alias("feature_set"),
                F.lit(c.model_name).alias("model_name"),
                *COUNTY_DAY_KEYS,
                TARGET,
                "risk_probability",
                "predicted",
                *keep,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _training_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, name)
    return run_dir, f"{run_dir}/models"


def fit_logistic_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic coefficients on the standardised scale, per feature set."""
    run_dir, models_dir = _training_dirs(spark, "logistic")
    prepared = prepare_split(county_days(spark, tables_dir), run_dir, allow_fallback=False)
    fitted = fit_candidates(prepared, models_dir, model_names=["logistic_regression"])
    rows = []
    for c in fitted:
        rows += models.logistic_coefficients(c.model, c.feature_set, FEATURE_SETS[c.feature_set])
    return spark.createDataFrame(rows, "feature_set string, feature string, position int, coefficient double")


def fit_forest_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest probabilities of the held-out rows, per feature set."""
    run_dir, models_dir = _training_dirs(spark, "forest")
    prepared = prepare_split(county_days(spark, tables_dir), run_dir, allow_fallback=False)
    fitted = fit_candidates(prepared, models_dir, model_names=["random_forest"])
    preds = candidate_predictions(prepared, fitted)
    return preds.select(
        "feature_set", *COUNTY_DAY_KEYS, TARGET, "risk_probability", "predicted"
    )


def compare_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four candidates' predictions of the held-out rows."""
    run_dir, models_dir = _training_dirs(spark, "candidates")
    prepared = prepare_split(county_days(spark, tables_dir), run_dir)
    fitted = fit_candidates(prepared, models_dir)
    preds = overwrite_table(candidate_predictions(prepared, fitted), f"{run_dir}/predictions")
    return preds.select("feature_set", "model_name", *COUNTY_DAY_KEYS, TARGET, "risk_probability", "predicted")


@dataclass
class TrainingOutcome:
    leaderboard: DataFrame
    winner: DataFrame
    winner_model_path: str
    selected_threshold: float
    run_dir: str


def train_risk_models(spark: SparkSession, days: DataFrame, run_dir: str) -> TrainingOutcome:
    """The whole training job over county-days; every output is stored under ``run_dir``."""
    models_dir = f"{run_dir}/models"
    prepared = prepare_split(days, run_dir)
    fitted = fit_candidates(prepared, models_dir)
    preds = overwrite_table(candidate_predictions(prepared, fitted), f"{run_dir}/predictions")

    leaderboard = overwrite_table(metrics.model_leaderboard(preds), f"{run_dir}/leaderboard")
    leaderboard = leaderboard.orderBy(
        F.col("best_threshold_f1").desc(), metrics.candidate_index(F.col("feature_set"), F.col("model_name"))
    )
    export_threshold_tables(metrics.threshold_sweep(preds), f"{run_dir}/threshold_metrics")
    store_run_records(
        run_records(leaderboard, prepared.strategy, prepared.split_date), f"{run_dir}/run_results"
    )
    winner = overwrite_table(metrics.best_model(leaderboard), f"{run_dir}/best_model")
    winner_preds = metrics.winner_predictions(preds, winner)
    overwrite_table(metrics.classification_report(winner_preds), f"{run_dir}/classification_report")
    overwrite_table(metrics.confusion_matrix(winner_preds), f"{run_dir}/confusion_matrix")

    best = winner.first()
    path = next(c.model_path for c in fitted if c.run_id == best["best_model_run_id"])
    return TrainingOutcome(leaderboard, winner, path, float(best["selected_threshold"]), run_dir)


def train_risk_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and compare the four candidates; returns the leaderboard."""
    run_dir = new_run_dir(spark, "training")
    return train_risk_models(spark, county_days(spark, tables_dir), run_dir).leaderboard


def risk_scores_job(
    spark: SparkSession,
    tables_dir: str,
    model_uri: str | None = None,
    threshold_text: str | float | None = HIGH_RISK_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every county-day with a saved model and store the risk table.

    Without ``model_uri`` the candidates are trained first and the winner's
    saved model is used.
    """
    days = county_days(spark, tables_dir)
    if model_uri is None:
        model_uri = train_risk_models(spark, days, new_run_dir(spark, "training")).winner_model_path
    scores = risk_scores(history.scoring_features(days), model_uri, "true", threshold_text)
    return overwrite_table(scores, f"{output_dir or new_run_dir(spark, 'tables')}/risk_scores")


def risk_scores_disabled_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The risk table without a model, stored like the scored one."""
    scores = risk_scores(history.scoring_features(county_days(spark, tables_dir)), None, "false")
    return overwrite_table(scores, f"{output_dir or new_run_dir(spark, 'tables')}/risk_scores")

