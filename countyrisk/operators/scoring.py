"""Risk scoring of county-days with a saved MLlib pipeline.

Scoring stays in the JVM: the saved ``PipelineModel`` carries its own
feature assembly (and scaling), so each model reads exactly the columns it
was trained on, and Spark ships the fitted model to executors once per task
set rather than once per row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.schema import (
    COUNTY_DAY_KEYS,
    DAY_MEASURES,
    HIGH_RISK_THRESHOLD,
    RISK_SCORE_COLUMNS,
    SCORING_DISABLED_URI,
    SCORING_FEATURES,
)


def parse_threshold(text: str | float | None, default: float = HIGH_RISK_THRESHOLD) -> float:
    """A threshold given as text; anything that is not a finite number means the default."""
    try:
        value = float(str(text).strip())
    except (TypeError, ValueError):
        return default
    return value if value == value and value not in (float("inf"), float("-inf")) else default


def scoring_enabled(switch: str | None, model_uri: str | None) -> bool:
    """Scoring runs only when a model location is set and the switch reads 'true'."""
    return bool(model_uri) and str(switch or "").strip().lower() == "true"


def flag_high_risk(probability: Column, threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """1 at or above the threshold, 0 below, NULL without a probability."""
    return (probability >= F.lit(float(threshold))).cast("int")


def positive_class_probability(
    probabilities: Column,
    classes: list | None = None,
    mask: Column | None = None,
    is_vector: bool = True,
) -> Column:
    """Probability of class 1 from a class-probability vector, validated.

    Takes the column of class 1 (the last column when class 1 is not among
    ``classes``); ``probabilities`` is an MLlib vector, or an array of doubles
    with ``is_vector=False``. The job fails when a row has fewer than two class columns
    or a probability outside [0, 1] or NaN. Rows where ``mask`` is true get
    NULL without being checked.
    """
    classes = list(classes) if classes is not None else [0, 1]
    values = vector_to_array(probabilities) if is_vector else probabilities
    width = F.size(values)
    index = classes.index(1) if 1 in classes else None
    picked = F.element_at(values, F.lit(index + 1)) if index is not None else F.element_at(values, -1)
    checked = (
        F.when(
            probabilities.isNull() | (width < 2),
            F.raise_error(F.lit("The risk model did not return binary class probabilities.")),
        )
        .when(
            F.isnan(picked) | (picked < 0) | (picked > 1),
            F.raise_error(F.lit("The risk model returned a probability outside [0, 1].")),
        )
        .otherwise(picked)
        .cast("double")
    )
    if mask is None:
        return checked
    return F.when(mask, F.lit(None).cast("double")).otherwise(checked)


def stated_class_probability(classes: Column, probabilities: Column) -> Column:
    """Probability of class 1 from stored model output, or the ``problem`` that rules it out.

    The same rule as ``positive_class_probability`` for rows of different models: ``classes``
    is an array that names the class of each probability, NULL where a model doesn't state
    it. Without class 1 the last value counts. No row fails the job.
    """
    place = F.coalesce(F.array_position(classes, F.lit(1)), F.lit(0)).cast("int")
    picked = F.when(place > 0, F.get(probabilities, place - 1)).otherwise(F.get(probabilities, F.size(probabilities) - 1))
    problem = (
        F.when(probabilities.isNull() | (F.size(probabilities) < 2), "no binary class probabilities")
        .when(picked.isNull(), "no value for the class")
        .when(F.isnan(picked) | (picked < 0) | (picked > 1), "probability outside [0, 1]")
    )
    return F.struct(F.when(problem.isNull(), picked).cast("double").alias("probability"), problem.alias("problem"))


def incomplete_measures(columns: list[str] = DAY_MEASURES) -> Column:
    """True when any day measure is NULL; such rows are not scored."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def score_with_model(
    features: DataFrame, model_uri: str, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Risk score table: scoring features, class-1 probability, flag, model.

    ``features`` is the output of ``scoring_features``. Rows with a missing
    day measure get NULL probability and flag.
    """
    model = PipelineModel.load(model_uri)
    scored = model.transform(features)
    if "probability" not in scored.columns:
        raise ValueError(f"The risk model at {model_uri} gives no class probabilities.")
    probability = positive_class_probability(F.col("probability"), mask=incomplete_measures())
    out = scored.select(
        *COUNTY_DAY_KEYS,
        *SCORING_FEATURES,
        "major_outage",
        probability.alias("risk_probability"),
    )
    out = out.withColumn("high_risk_flag", flag_high_risk(F.col("risk_probability"), threshold))
    out = out.withColumn("model_uri", F.lit(model_uri))
    return out.select(*RISK_SCORE_COLUMNS)


def score_disabled(features: DataFrame) -> DataFrame:
    """The risk score table without a model: same rows and columns, empty scores."""
    return features.select(
        *COUNTY_DAY_KEYS,
        *SCORING_FEATURES,
        "major_outage",
        F.lit(None).cast("double").alias("risk_probability"),
        F.lit(None).cast("int").alias("high_risk_flag"),
        F.lit(SCORING_DISABLED_URI).alias("model_uri"),
    )


def risk_scores(
    features: DataFrame,
    model_uri: str | None,
    enable_scoring: str | None = "true",
    threshold_text: str | float | None = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Scored or disabled risk table, decided when the plan is built."""
    if scoring_enabled(enable_scoring, model_uri):
        return score_with_model(features, str(model_uri), parse_threshold(threshold_text))
    return score_disabled(features)
