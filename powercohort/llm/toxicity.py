"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

One weight per feature is shared by all grades; ordered thresholds split the weighted sum into the
probabilities of the grades, and their mean is the expected severity.  Features are the distinct words of a text and
the words' first letters, which catch inflected forms.

Null and empty texts have no features and get the severity that the thresholds alone give.  Repeated rows get the same
answer.  Grades come from a bounded sample; if it holds fewer than two grades, the model answers that grade (or 0).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import stored, training_sample

SAMPLE = 8_000
FEATURES = 50_000
MIN_DOCS = 5
#: From this expected severity on, a text counts as toxic.
TOXIC = 0.5
STEMS = (4, 5, 6)
WORDS = regex.compile(r"\p{L}+")
STEPS = 200
PENALTY = 0.02


def features_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and their beginnings marked by a trailing asterisk."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) >= n}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and the thresholds between grades, in rising order."""

    weights: dict[str, float]
    thresholds: np.ndarray
    lowest: int = 0

    def grades(self, totals: np.ndarray) -> np.ndarray:
        """Probability of each grade (columns) for each weighted sum."""
        below = 1 / (1 + np.exp(np.clip(totals[:, None] - self.thresholds[None, :], -500, 500)))
        return np.diff(below, axis=1, prepend=0, append=1)


def _fit(flat: np.ndarray, sizes: np.ndarray, grades: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood by adaptive gradient steps over all rows.

    ``flat`` holds the feature numbers of one row after the other, and ``sizes`` how many each row has.
    """
    n_rows = len(sizes)
    row = np.repeat(np.arange(n_rows), sizes)
    top = int(grades.max())
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(0.001, 0.999)
    start = np.log(share / (1 - share))
    # The first threshold, then the logarithms of the gaps, so that the order always holds.
    free = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1):
        w, gaps = free[:n_features], np.exp(free[n_features + 1 :])
        limits = free[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(row, w[flat], n_rows)
        edge = lambda k: 1 / (1 + np.exp(np.clip(total - limits[np.clip(k, 0, top - 1)], -30, 30)))
        upper = np.where(grades < top, edge(grades), 1.0)
        lower = np.where(grades > 0, edge(grades - 1), 0.0)
        p = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / p, lower * (1 - lower) / p
        by_limit = np.bincount(grades[grades < top], up[grades < top], top)
        by_limit -= np.bincount(grades[grades > 0] - 1, down[grades > 0], top)
        after = np.cumsum(by_limit[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, (down - up)[row], n_features) - PENALTY * w * n_rows**0.5,
                                   after[:1], after[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        free = free + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(free[n_features + 1 :])
    return free[:n_features], free[n_features] + np.concatenate([[0], np.cumsum(gaps)])


def fit(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Learn ``grades.severity`` (0 for harmless, then rising whole numbers) from the texts of at most ``sample`` documents."""
    graded = grades.where("severity IS NOT NULL").groupBy("doc_id").agg(F.max("severity").cast("int").alias("severity"))
    picked = graded.join(F.broadcast(training_sample(graded, sample)), "doc_id")

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features_of(t)) for t in texts], dtype=object)

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most `sample` rows
    rows = stored(texts.select("doc_id", "severity", found("text").alias("features")), "severity-sample")
    counted = rows.select(F.explode("features").alias("feature")).groupBy("feature").count()
    kept = counted.where(F.col("count") >= MIN_DOCS).orderBy(F.desc("count"), "feature").limit(FEATURES)
    names = {r.feature: i for i, r in enumerate(kept.collect())}
    shared = docs.sparkSession.sparkContext.broadcast(names)

    @F.pandas_udf("array<int>")
    def numbered(features: pd.Series) -> pd.Series:
        return pd.Series([[i for x in fs if (i := shared.value.get(x)) is not None] for fs in features], dtype=object)

    data = rows.select("doc_id", "severity", numbered("features").alias("ids")).toArrow().sort_by("doc_id")
    ids = data["ids"].combine_chunks()
    y = data["severity"].to_numpy() if len(data) else np.zeros(1, int)
    levels, y = np.unique(y, return_inverse=True)
    if len(levels) < 2:
        return SeverityModel({}, np.zeros(0), int(levels[0]))
    weights, thresholds = _fit(ids.flatten().to_numpy().astype(int), ids.value_lengths().to_numpy(), y, len(names))
    spread = np.repeat(thresholds, np.diff(levels))  # grades that no row has get no probability
    return SeverityModel({n: float(weights[i]) for n, i in names.items()}, spread, int(levels[0]))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (the expected grade) and ``grade`` (the likeliest one)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FEATURES

    @F.pandas_udf("struct<severity:double,grade:int>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weight = model.weights.get
        for texts in batches:
            totals = np.array([sum(weight(f, 0.0) for f in features_of(t)) for t in texts], float)
            p = model.grades(totals)
            yield pd.DataFrame({
                "severity": model.lowest + p @ np.arange(p.shape[1]), "grade": (model.lowest + p.argmax(1)).astype("int32"),
            })

    found = docs.withColumn("__found", scored("text"))
    return found.withColumns({"severity": F.col("__found.severity"), "grade": F.col("__found.grade")}).drop("__found")
