"""Evaluation of candidate models from their held-out predictions.

Input is a predictions DataFrame with ``run_id``, ``feature_set``,
``model_name``, the 0/1 label and ``risk_probability``. Every metric is
computed per candidate with grouped aggregations:

* Exact ROC-AUC and average precision need, for every distinct score, the
  label counts below it. Predictions are first reduced to one row per
  candidate and distinct score; those rows are cut into ordered quantile
  buckets, bucket totals become offsets on a table bounded by the bucket
  count, and running sums are finished inside each bucket. No task ever
  holds a candidate's whole score list.
* The threshold sweep maps each score to the number of review thresholds it
  reaches, so one aggregation with a dozen groups per candidate serves all
  thresholds; rows are never multiplied by the threshold count.
* The leaderboard derives every metric from one table of label counts per
  candidate and distinct score, written once to the checkpoint folder, so
  the predictions are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyrisk.functions.ratios import f1 as f1_score
from countyrisk.functions.ratios import ratio_or_zero
from countyrisk.operators.ordering import (
    broadcast_if_small,
    bucketize,
    exclusive_running_sums,
    quantile_splits,
)
from countyrisk.schema import (
    CLASS_NAMES,
    FEATURE_SETS,
    MODEL_NAMES,
    REVIEW_THRESHOLDS,
    TARGET,
)
from countyrisk.session import workspace_dir

CANDIDATE = ["run_id", "feature_set", "model_name"]
SCORE = "risk_probability"
# Offsets tables hold one row per candidate and bucket.
OFFSET_ROWS_BOUND = 200_000
DEFAULT_PREDICTION_CUTOFF = 0.5
COMPARE_DECIMALS = 12


def candidate_index(feature_set: Column, model_name: Column) -> Column:
    """Position of a candidate in fitting order: feature set, then model."""
    fs = F.lit(None).cast("int")
    for i, name in enumerate(FEATURE_SETS):
        fs = F.when(feature_set == name, F.lit(i)).otherwise(fs)
    mn = F.lit(None).cast("int")
    for i, name in enumerate(MODEL_NAMES):
        mn = F.when(model_name == name, F.lit(i)).otherwise(mn)
    return F.coalesce(fs * len(MODEL_NAMES) + mn, F.lit(10_000))


def _label_counts(label: str = TARGET) -> list:
    return [
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ]


def score_counts(predictions: DataFrame, label: str = TARGET, persist: bool = True) -> DataFrame:
    """Label counts per candidate and distinct score: the only pass over the
    predictions that every metric needs.

    With ``persist`` the table is written to the checkpoint folder, so the
    metrics derived from it (each needs a few passes) never rescan or
    recompute the predictions.
    """
    counts = predictions.groupBy(*CANDIDATE, SCORE).agg(*_label_counts(label))
    if persist:
        workspace_dir(predictions.sparkSession)
        counts = counts.checkpoint(eager=True)
    return counts


def ladder_from_counts(distinct: DataFrame) -> DataFrame:
    """Per candidate and distinct score: label counts at the score and below
    it, plus the candidate's totals."""
    splits = quantile_splits(distinct, SCORE)
    bucketed = bucketize(distinct, SCORE, splits, "bucket")
    totals = bucketed.groupBy(*CANDIDATE, "bucket").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg")
    )
    offsets = exclusive_running_sums(totals, CANDIDATE, "bucket", ["bpos", "bneg"])
    run_w = Window.partitionBy(*CANDIDATE)
    offsets = offsets.select(
        *CANDIDATE,
        "bucket",
        "before_bpos",
        "before_bneg",
        F.sum("bpos").over(run_w).alias("total_pos"),
        F.sum("bneg").over(run_w).alias("total_neg"),
    )
    offsets = broadcast_if_small(offsets, OFFSET_ROWS_BOUND)
    within = (
        Window.partitionBy(*CANDIDATE, "bucket")
        .orderBy(SCORE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = bucketed.join(offsets, [*CANDIDATE, "bucket"])
    return joined.select(
        *CANDIDATE,
        SCORE,
        "pos",
        "neg",
        (F.col("before_bpos") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_below"),
        (F.col("before_bneg") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
        "total_pos",
        "total_neg",
    )


def score_ladder(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """Per candidate and distinct score: label counts at the score and below it,
    plus the candidate's totals."""
    return ladder_from_counts(score_counts(predictions, label))


def roc_auc_from_ladder(ladder: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half."""
    pairs = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    agg = ladder.groupBy(*CANDIDATE).agg(
        F.sum(pairs).alias("pairs"),
        F.first("total_pos").alias("p"),
        F.first("total_neg").alias("n"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("pairs") / (F.col("p") * F.col("n")))
    return agg.select(*CANDIDATE, auc.cast("double").alias("roc_auc"))


def average_precision_from_ladder(ladder: DataFrame) -> DataFrame:
    """Step sum over distinct scores of recall gain times precision at that score."""
    tp = F.col("total_pos") - F.col("pos_below")
    fp = F.col("total_neg") - F.col("neg_below")
    term = F.when(
        F.col("pos") > 0,
        (F.col("pos") / F.col("total_pos")) * (tp / (tp + fp)),
    ).otherwise(F.lit(0.0))
    agg = ladder.groupBy(*CANDIDATE).agg(F.sum(term).alias("ap"), F.first("total_pos").alias("p"))
    return agg.select(*CANDIDATE, F.when(F.col("p") > 0, F.col("ap")).cast("double").alias("average_precision"))


def roc_auc(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """Exact ROC-AUC per candidate (NULL when a class is missing)."""
    return roc_auc_from_ladder(score_ladder(predictions, label))


def average_precision(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """Average precision per candidate as a step sum (NULL without positives)."""
    return average_precision_from_ladder(score_ladder(predictions, label))


def ranking_metrics(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """ROC-AUC and average precision from one shared ladder."""
    return ranking_from_counts(score_counts(predictions, label))


def ranking_from_counts(counts: DataFrame) -> DataFrame:
    ladder = ladder_from_counts(counts)
    return roc_auc_from_ladder(ladder).join(average_precision_from_ladder(ladder), CANDIDATE)


def _bin_of(score: Column, edges: Column, bins: int) -> Column:
    """How many of the sorted ``edges`` a score reaches, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(bins.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= score, at + step).otherwise(at)
    )


def binned_roc_auc(predictions: DataFrame, bins: int = 1000, label: str = TARGET) -> DataFrame:
    """Approximate ROC-AUC from at most ``bins`` ordered score bins.

    One quantile pass fixes each candidate's own bin edges; the rows are then
    reduced to label counts per candidate and bin, and the curve is integrated
    over bins, treating each bin as one tied score.
    """
    shares = [i / bins for i in range(1, bins)]
    edges = predictions.groupBy(*CANDIDATE).agg(F.percentile_approx(SCORE, shares, 10 * bins).alias("edges"))
    binned = predictions.join(edges, CANDIDATE).withColumn("bin", _bin_of(F.col(SCORE), F.col("edges"), bins))
    counts = binned.groupBy(*CANDIDATE, "bin").agg(*_label_counts(label))
    run_w = Window.partitionBy(*CANDIDATE)
    cum = exclusive_running_sums(counts, CANDIDATE, "bin", ["neg"]).select(
        "*", F.sum("pos").over(run_w).alias("p"), F.sum("neg").over(run_w).alias("n")
    )
    pairs = F.col("pos").cast("double") * (F.col("before_neg") + 0.5 * F.col("neg"))
    agg = cum.groupBy(*CANDIDATE).agg(
        F.sum(pairs).alias("pairs"), F.first("p").alias("p"), F.first("n").alias("n")
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("pairs") / (F.col("p") * F.col("n")))
    return agg.select(*CANDIDATE, auc.cast("double").alias("roc_auc_approx"))


def threshold_level(score: Column, thresholds: list[float] = REVIEW_THRESHOLDS) -> Column:
    """How many review thresholds a score reaches (score >= threshold)."""
    level = F.lit(0)
    for t in thresholds:
        level = level + (score >= F.lit(float(t))).cast("int")
    return level


def threshold_sweep(
    predictions: DataFrame, thresholds: list[float] = REVIEW_THRESHOLDS, label: str = TARGET
) -> DataFrame:
    """Precision, recall, F1 and flag counts per candidate at each threshold.

    A row is flagged at threshold ``t`` when its score is at least ``t``.
    """
    counts = predictions.groupBy(*CANDIDATE, SCORE).agg(*_label_counts(label))
    return sweep_from_counts(counts, thresholds)


def sweep_from_counts(counts: DataFrame, thresholds: list[float] = REVIEW_THRESHOLDS) -> DataFrame:
    """The threshold sweep from label counts per candidate and score."""
    levels = counts.groupBy(*CANDIDATE, threshold_level(F.col(SCORE), thresholds).alias("level")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    grid = F.array(
        *[F.struct(F.lit(i + 1).alias("j"), F.lit(float(t)).alias("threshold")) for i, t in enumerate(thresholds)]
    )
    exploded = levels.select(*CANDIDATE, "level", "pos", "neg", F.explode(grid).alias("g"))
    reached = F.col("level") >= F.col("g.j")
    per_t = exploded.groupBy(*CANDIDATE, F.col("g.threshold").alias("threshold")).agg(
        F.sum(F.when(reached, F.col("pos") + F.col("neg")).otherwise(0)).cast("bigint").alias("flagged_count"),
        F.sum(F.when(reached, F.col("pos")).otherwise(0)).cast("bigint").alias("true_positives"),
        F.sum(F.when(reached, F.col("neg")).otherwise(0)).cast("bigint").alias("false_positives"),
        F.sum("pos").cast("bigint").alias("positives"),
    )
    precision = ratio_or_zero(F.col("true_positives"), F.col("flagged_count"))
    recall = ratio_or_zero(F.col("true_positives"), F.col("positives"))
    return per_t.select(
        *CANDIDATE,
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
        f1_score(precision, recall).alias("f1"),
        "flagged_count",
        "true_positives",
        "false_positives",
    )


def confusion_counts(predictions: DataFrame, label: str = TARGET, cutoff: float = DEFAULT_PREDICTION_CUTOFF) -> DataFrame:
    """TP, FP, FN and TN per candidate at the default prediction (score > cutoff)."""
    predicted = F.col(SCORE) > F.lit(cutoff)
    actual = F.col(label) == 1
    return predictions.groupBy(*CANDIDATE).agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
    )


def confusion_from_counts(counts: DataFrame, cutoff: float = DEFAULT_PREDICTION_CUTOFF) -> DataFrame:
    """The default-prediction confusion counts from label counts per score."""
    predicted = F.col(SCORE) > F.lit(cutoff)
    return counts.groupBy(*CANDIDATE).agg(
        F.sum(F.when(predicted, F.col("pos")).otherwise(0)).cast("bigint").alias("true_positives"),
        F.sum(F.when(predicted, F.col("neg")).otherwise(0)).cast("bigint").alias("false_positives"),
        F.sum(F.when(~predicted, F.col("pos")).otherwise(0)).cast("bigint").alias("false_negatives"),
        F.sum(F.when(~predicted, F.col("neg")).otherwise(0)).cast("bigint").alias("true_negatives"),
    )


def _default_metrics(counts: DataFrame) -> DataFrame:
    precision = ratio_or_zero(F.col("true_positives"), F.col("true_positives") + F.col("false_positives"))
    recall = ratio_or_zero(F.col("true_positives"), F.col("true_positives") + F.col("false_negatives"))
    return counts.select(
        *CANDIDATE,
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        precision.alias("precision"),
        recall.alias("recall"),
        f1_score(precision, recall).alias("f1"),
    )


def default_threshold_metrics(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """Positive-class precision, recall and F1 at the default prediction."""
    return _default_metrics(confusion_counts(predictions, label))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Each candidate's sweep row with the best F1, then precision, then recall,
    then the lower threshold (values compared at 12 decimals)."""
    w = Window.partitionBy("run_id").orderBy(
        F.round("f1", COMPARE_DECIMALS).desc(),
        F.round("precision", COMPARE_DECIMALS).desc(),
        F.round("recall", COMPARE_DECIMALS).desc(),
        F.col("threshold").asc(),
    )
    return sweep.withColumn("__pick", F.row_number().over(w)).where(F.col("__pick") == 1).drop("__pick")


def model_leaderboard(predictions: DataFrame, label: str = TARGET) -> DataFrame:
    """One row per candidate: ranking metrics, default-threshold metrics and
    its best review threshold, best first (ties in fitting order).

    All parts derive from one table of label counts per candidate and
    distinct score, so the predictions are scanned once.
    """
    counts = score_counts(predictions, label)
    ranking = ranking_from_counts(counts)
    default = _default_metrics(confusion_from_counts(counts)).select(*CANDIDATE, "f1", "precision", "recall")
    best = best_threshold(sweep_from_counts(counts)).select(
        *CANDIDATE,
        F.col("threshold").alias("best_threshold"),
        F.col("f1").alias("best_threshold_f1"),
        F.col("precision").alias("best_threshold_precision"),
        F.col("recall").alias("best_threshold_recall"),
    )
    board = ranking.join(default, CANDIDATE).join(best, CANDIDATE)
    return board.orderBy(
        F.col("best_threshold_f1").desc(), candidate_index(F.col("feature_set"), F.col("model_name"))
    ).select(
        "feature_set",
        "model_name",
        "roc_auc",
        "average_precision",
        "f1",
        "precision",
        "recall",
        "best_threshold",
        "best_threshold_f1",
        "best_threshold_precision",
        "best_threshold_recall",
        "run_id",
    )


def best_model(leaderboard: DataFrame) -> DataFrame:
    """Exactly one row: the candidate with the highest best-threshold F1
    (12 decimals), the earlier candidate winning a tie."""
    top = leaderboard.orderBy(
        F.round("best_threshold_f1", COMPARE_DECIMALS).desc(),
        candidate_index(F.col("feature_set"), F.col("model_name")).asc(),
    ).limit(1)
    return top.select(
        F.col("model_name").alias("best_model_name"),
        F.col("feature_set").alias("best_feature_set"),
        F.col("run_id").alias("best_model_run_id"),
        F.col("best_threshold").alias("selected_threshold"),
        F.col("roc_auc").alias("best_roc_auc"),
        F.col("average_precision").alias("best_average_precision"),
        "best_threshold_f1",
    )


def winner_predictions(predictions: DataFrame, winner: DataFrame) -> DataFrame:
    """Predictions of the winning candidate; the winner is a single row."""
    pick = F.broadcast(winner.select(F.col("best_model_run_id").alias("run_id")))
    return predictions.join(pick, "run_id")


def confusion_matrix(winner_preds: DataFrame, label: str = TARGET) -> DataFrame:
    """Four rows of actual by predicted class counts, zeros included."""
    counts = confusion_counts(winner_preds, label)
    cells = F.array(
        F.struct(F.lit(0).alias("a"), F.lit(0).alias("p"), F.col("true_negatives").alias("rows")),
        F.struct(F.lit(0).alias("a"), F.lit(1).alias("p"), F.col("false_positives").alias("rows")),
        F.struct(F.lit(1).alias("a"), F.lit(0).alias("p"), F.col("false_negatives").alias("rows")),
        F.struct(F.lit(1).alias("a"), F.lit(1).alias("p"), F.col("true_positives").alias("rows")),
    )
    return counts.select("run_id", F.explode(cells).alias("c")).select(
        "run_id",
        F.col("c.a").cast("int").alias("actual_label"),
        F.col("c.p").cast("int").alias("predicted_label"),
        F.col("c.rows").cast("bigint").alias("rows"),
    )


def classification_report(winner_preds: DataFrame, label: str = TARGET) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows at the default prediction."""
    c = confusion_counts(winner_preds, label)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    total = tp + fp + fn + tn
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f0, f1v = f1_score(p0, r0), f1_score(p1, r1)
    s0, s1 = tn + fp, tp + fn
    acc = ratio_or_zero(tp + tn, total)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1_score"),
            s.alias("support"),
        )

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1v, s1),
        row("accuracy", acc, acc, acc, acc),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1v) / 2, total),
        row(
            "weighted avg",
            ratio_or_zero(p0 * s0 + p1 * s1, total),
            ratio_or_zero(r0 * s0 + r1 * s1, total),
            ratio_or_zero(f0 * s0 + f1v * s1, total),
            total,
        ),
    )
    return c.select(F.explode(rows).alias("r")).select(
        "r.row_label",
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1_score").cast("double").alias("f1_score"),
        F.col("r.support").cast("double").alias("support"),
    )
