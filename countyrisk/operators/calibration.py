"""Calibration of risk probabilities by isotonic regression.

Balanced class weights inflate a model's probabilities. The calibrated
probability is the non-decreasing function of the score that lies closest
to the labels. It is a step function: neighbouring scores are pooled while
their share of major outages doesn't rise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyrisk.schema import TARGET

_STEP = "run_id string, low double, high double, rows long, major_outages long"
_FIELDS = ["run_id", "low", "high", "rows", "major_outages"]
_BUCKETS = 1024


def pool_steps(steps: Iterable[tuple]) -> Iterator[list]:
    """Merge steps (run, low, high, rows, positives), sorted by run and score, until shares rise within a run."""
    pooled: list[list] = []
    for step in steps:
        if pooled and pooled[-1][0] != step[0]:
            yield from pooled
            pooled = []
        pooled.append(list(step))
        while len(pooled) > 1 and pooled[-2][4] * pooled[-1][3] >= pooled[-1][4] * pooled[-2][3]:
            _, _, high, rows, positives = pooled.pop()
            pooled[-1][2] = high
            pooled[-1][3] += rows
            pooled[-1][4] += positives
    yield from pooled


def score_counts(predictions: DataFrame) -> DataFrame:
    """Rows and major outages per candidate and distinct probability; rows without either value are left out."""
    known = predictions.where(F.col("risk_probability").isNotNull() & F.col(TARGET).isNotNull())
    return known.groupBy("run_id", "risk_probability").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(TARGET).cast("long")).alias("major_outages")
    )


def fit_calibration(counts: DataFrame) -> DataFrame:
    """Steps of each candidate's calibration: score range, rows and major outages in it.

    Ranges of scores are pooled side by side, then the steps left over are pooled
    per candidate. Steps with rising shares of n rows number at most in the order of
    n to the power 2/3, so the second pass stays small.
    """

    def pool_range(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for part in parts for row in part.itertuples(index=False, name=None))
        yield pd.DataFrame(list(pool_steps(rows)), columns=_FIELDS)

    def pool_run(part: pd.DataFrame) -> pd.DataFrame:
        rows = part.sort_values("low").itertuples(index=False, name=None)
        return pd.DataFrame(list(pool_steps(rows)), columns=_FIELDS)

    single = counts.selectExpr("run_id", "risk_probability AS low", "risk_probability AS high", "rows", "major_outages")
    ranges = single.repartitionByRange("run_id", "low").sortWithinPartitions("run_id", "low")
    return ranges.mapInPandas(pool_range, _STEP).groupBy("run_id").applyInPandas(pool_run, _STEP)


def calibrate(counts: DataFrame, steps: DataFrame) -> DataFrame:
    """The calibrated probability of every candidate's distinct probabilities.

    Scores meet only steps that touch their own thousandth of the range.
    """
    bucket = F.floor(F.col("risk_probability") * _BUCKETS)
    touched = F.sequence(F.floor(F.col("low") * _BUCKETS), F.floor(F.col("high") * _BUCKETS))
    step = steps.select("run_id", "low", "high", (F.col("major_outages") / F.col("rows")).alias("share"), F.explode(touched).alias("bucket"))
    found = counts.withColumn("bucket", bucket).join(step, ["run_id", "bucket"])
    return found.where("risk_probability BETWEEN low AND high").select(
        "run_id", "risk_probability", "rows", "major_outages", F.col("share").alias("calibrated_probability")
    )
