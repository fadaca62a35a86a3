"""Document quality by ordinal regression on graded ratings.

A cumulative-link (proportional odds) model: one weight per hashed text
feature, shared by all grades, and ordered thresholds between the grades. It
gives each document an expected grade and the probability of reaching at
least a given grade, by which documents are selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

BITS = 18
_EDGES = ".,;:!?\"'()[]#$%&*|"


def text_features(text: str) -> np.ndarray:
    """Hashed features of a whole text: the distinct words, and tenths of a few layout ratios."""
    words = text.split()
    distinct = set(words)
    n = max(len(words), 1)
    found = {w.strip(_EDGES).lower() for w in distinct}
    found.add(f"distinct {10 * len(distinct) // n} {n.bit_length()}")
    found.add(f"upper {10 * sum(map(str.isupper, words)) // n}")
    found.add(f"marks {10 * sum(map(text.count, '#$%&*|!')) // n}")
    found.add(f"short {n < 5}")
    return np.unique(np.fromiter((zlib.crc32(f.encode("utf-8", "replace")) for f in found), np.uint32, len(found)) >> np.uint32(32 - BITS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(
    features: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float = 1.0, least_texts: int = 5, steps: int = 150
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood (Adam, full batches).

    Features found in fewer than ``least_texts`` texts keep weight zero.
    """
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(flat, minlength=1 << BITS) >= least_texts
    flat, owner = flat[common[flat]], owner[common[flat]]
    used, flat = np.unique(flat, return_inverse=True)
    shares = np.array([(grades > g).mean() for g in range(levels - 1)]).clip(1e-4, 1 - 1e-4)
    first = np.log((1 - shares) / shares)
    # The first threshold, then logarithms of the gaps, so the thresholds stay in order.
    at = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square, n = np.zeros_like(at), np.zeros_like(at), len(features)
    for step in range(1, steps + 1):
        weights, cuts = at[: len(used)], at[len(used) :]
        thresholds = np.concatenate([[-np.inf], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])), [np.inf]])
        score = np.bincount(owner, weights[flat], n)
        upper, lower = _sigmoid(thresholds[grades + 1] - score), _sigmoid(thresholds[grades] - score)
        mass = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = -upper * (1 - upper) / mass, lower * (1 - lower) / mass
        by_threshold = (np.bincount(grades, d_upper, levels) + np.roll(np.bincount(grades, d_lower, levels), -1))[: levels - 1]
        d_cuts = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
        slope = np.concatenate([np.bincount(flat, -(d_upper + d_lower)[owner], len(used)) + penalty * weights, d_cuts]) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[used] = at[: len(used)]
    cuts = at[len(used) :]
    return weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


@dataclass
class QualityModel:
    """Feature weights and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str]) -> np.ndarray:
        """Probability of reaching at least grade 1, 2, ... for each text."""
        score = np.array([self.weights[text_features(t)].sum() for t in texts])
        return _sigmoid(score[:, None] - self.thresholds[None, :])

    def grade(self, text: Column) -> Column:
        """Struct of ``expected_grade`` and ``at_least``, the tail probabilities of grades 1, 2, ..."""
        model = self

        @F.pandas_udf("expected_grade double, at_least array<double>")
        def graded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in parts:
                tails = model.tails([t or "" for t in texts]) if len(texts) else np.zeros((0, len(model.thresholds)))
                yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "at_least": list(tails)})

        return graded(text)


def fit_quality_model(
    rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", max_texts: int = 10_000
) -> QualityModel:
    """Fit on about ``max_texts`` rated documents, drawn by a hash of the id.

    Grades are whole numbers from 0. Rows without a grade teach nothing; a
    missing text counts as empty. Without two different grades to learn from, the
    model gives every document the one grade there is (0 without any).
    """
    known = rated.where(F.col(grade_col).isNotNull()).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(grade_col).cast("int").alias("grade"), F.xxhash64(F.col(id_col)).alias("draw")
    )
    # Counting needs ids and grades only, so the texts are read once, for the sample.
    n, top, low = known.agg(F.count("*"), F.max("grade"), F.min("grade")).first()
    if not n or top == low:
        return QualityModel(np.zeros(1 << BITS), np.where(np.arange(max(top or 0, 1)) < (top or 0), -40.0, 40.0))
    sample = known.where(F.pmod("draw", F.lit(1_000_000)) < int(min(1.0, max_texts / n) * 1_000_000))

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"draw": part["draw"], "grade": part["grade"], "features": [text_features(t) for t in part["text"]]})

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["draw", "grade"])
        weights, thresholds = fit_cumulative_link(list(part["features"]), part["grade"].to_numpy(), top + 1)
        return pd.DataFrame({"weights": [weights], "thresholds": [thresholds]})

    # One task fits the bounded sample; the features come from all tasks.
    hashed = stored(sample.mapInPandas(features, "draw long, grade int, features array<int>"), "quality-sample")
    found = hashed.groupBy().applyInPandas(fit, "weights array<double>, thresholds array<double>").first()
    if found is None:
        return QualityModel(np.zeros(1 << BITS), np.zeros(top))
    return QualityModel(np.array(found["weights"]), np.array(found["thresholds"]))
