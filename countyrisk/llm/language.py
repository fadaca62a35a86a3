"""Language identification by nearest centroid over hashed byte trigrams.

Each language gets several centroids, clustered from normalised TF-IDF vectors
of labelled texts. A text belongs to the language of the centroid with the
highest cosine similarity; a text farther from it than the learned limit is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

BITS = 12
UNDETERMINED = "und"


#: By byte: ASCII letters and all bytes of longer characters stay, anything else is a blank.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the byte trigrams of the text's lower-cased words, hashed into 2**BITS features."""
    b = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    b = b[np.concatenate([[True], (b[1:] != 32) | (b[:-1] != 32)])]
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(32 - BITS), minlength=1 << BITS)


def unit_vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    x = np.empty((len(texts), 1 << BITS), dtype=np.float32)
    for row, text in zip(x, texts):
        row[:] = np.log1p(trigram_counts(text)) * idf
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(norm > 0, norm, 1)


def cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: up to ``k`` unit centroids, started from rows far apart."""
    picked = [int(np.argmax(x @ x.mean(axis=0)))]
    while len(picked) < min(k, len(x)):
        picked.append(int(np.argmin((x @ x[picked].T).max(axis=1))))
    centroids = x[picked]
    for _ in range(rounds):
        owner = np.argmax(x @ centroids.T, axis=1)
        sums = np.stack([x[owner == j].sum(axis=0) if (owner == j).any() else c for j, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


@dataclass
class LanguageModel:
    """Centroids of every language and the lowest similarity each accepts."""

    languages: list[str]
    centroids: np.ndarray
    lowest: np.ndarray
    idf: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine similarity to it."""
        similar = unit_vectors(texts, self.idf) @ self.centroids.T
        best = similar.argmax(axis=1)
        return best, np.clip(similar[np.arange(len(texts)), best], 0.0, 1.0)

    def identify(self, text: Column) -> Column:
        """Struct of ``lang`` (``und`` without letters), ``score`` (cosine, 0 to 1) and ``accepted``."""
        model = self

        @F.pandas_udf("lang string, score double, accepted boolean")
        def nearest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in parts:
                found = []
                for i in range(0, len(texts), 256):
                    best, score = model.predict([t or "" for t in texts.iloc[i : i + 256]])
                    found.append(
                        pd.DataFrame(
                            {"lang": [model.languages[j] for j in best], "score": score.astype(float), "accepted": score >= model.lowest[best]}
                        )
                    )
                yield pd.concat(found) if found else pd.DataFrame({"lang": [], "score": [], "accepted": []})

        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return F.when(F.coalesce(text, F.lit("")).rlike("\\p{L}"), nearest(text)).otherwise(unknown)


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1500,
    centroids_per_language: int = 4,
    rejected_share: float = 0.001,
) -> LanguageModel:
    """Learn centroids from about ``texts_per_language`` labelled texts of each language.

    The sample is drawn by a hash of the id, so it doesn't depend on how the
    table is partitioned; languages with fewer texts use all of them. Rows
    without text or language teach nothing. ``rejected_share`` of a language's
    own sample lies below its limit of acceptance.
    """
    known = labelled.select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("draw")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((1, 1 << BITS), np.float32), np.ones(1), np.ones(1 << BITS, np.float32))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, texts_per_language / n))).otherwise(share)
    sample = stored(known.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000), "language-sample")

    def document_frequencies(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << BITS), 0
        for part in parts:
            for text in part["text"]:
                total += trigram_counts(text) > 0
                n += 1
        yield pd.DataFrame({"n": [n], "total": [total]})

    seen = sample.select("text").mapInPandas(document_frequencies, "n long, total array<double>").collect()
    n_texts = sum(r["n"] for r in seen)
    idf = np.log((1 + n_texts) / (1 + np.sum([r["total"] for r in seen], axis=0))).astype(np.float32) + 1

    def centroids(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        x = unit_vectors(list(part.sort_values("draw")["text"]), idf)
        found = cluster(x, centroids_per_language)
        lowest = float(np.quantile((x @ found.T).max(axis=1), rejected_share))
        return pd.DataFrame({"lang": key[0], "centroid": list(found), "lowest": lowest})

    rows = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, lowest double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(
        [r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32), np.array([r["lowest"] for r in rows]), idf
    )
