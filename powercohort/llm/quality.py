"""Quality of whole texts by a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins.  Boosting goes round the features in turn and adds a shallow
tree's output to the feature's lookup table; then the pairs that explain most of the rest get tables of
two features each.  A score is the sum of the looked-up values, turned into a probability.

Null and empty texts have all features zero and are scored like any other.  Repeated rows get the same score.
Labels come from a bounded sample; without labelled rows of both kinds every score is the share of good ones (or 0.5).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import memory_returned, training_sample

FEATURES = [
    "log_bytes", "word_bytes", "upper", "digit", "space", "newline", "sentence_marks", "other_marks", "non_ascii",
    "distinct_words", "repeated_words", "distinct_lines",
]
SAMPLE = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
RATE = 0.15
GOOD = 0.7


def _kinds() -> np.ndarray:
    """For each byte, the features that count it (rows)."""
    kinds = np.zeros((7, 256))
    for row, members in enumerate((range(65, 91), range(48, 58), b" \t\n\r\v\f", b"\n", b".,;:?!'\"-()")):
        kinds[row, list(members)] = 1
    kinds[5, [b for b in range(33, 127) if not chr(b).isalnum() and not kinds[4, b]]] = 1
    kinds[6, 128:] = 1
    return kinds


KINDS = _kinds()


def features_of(text: str | None) -> np.ndarray:
    """The values of FEATURES for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(len(FEATURES))
    shares = KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return np.array([
        np.log(len(data)), len(data) * (1 - shares[2]) / n, *shares,
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
    ])


@dataclass
class AdditiveModel:
    """Cut points per feature, and the lookup tables of single features and of pairs."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray | None = None
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that the label is good, for each row of feature values."""
        total = np.full(len(x), self.base)
        if self.tables is not None and len(x):
            b = self.bins(x)
            total += self.tables[np.arange(b.shape[1]), b].sum(1)
            for (i, j), table in self.pairs.items():
                total += table[_coarse(b[:, i]), _coarse(b[:, j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins, given sums of gradients and curvatures per bin: the output of each bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of each of two features at once: four outputs laid out over the grid, and their gain."""
    best, out = -1.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(a, b) for a in (slice(0, i), slice(i, None)) for b in (slice(0, j), slice(j, None))]
            gain = sum(_gain(g[p].sum(), h[p].sum()) for p in parts)
            if gain > best:
                best, cells = gain, parts
    for p in cells:
        out[p] = g[p].sum() / (h[p].sum() + 1)
    return out, best


def fit_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on feature rows ``x`` and 0/1 labels ``y``."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return model
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model.cuts = [np.unique(np.quantile(x[:, j], steps)) for j in range(x.shape[1])]
    b = model.bins(x)
    model.tables = np.zeros((x.shape[1], BINS))
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(x.shape[1]):
            g, h = slopes()
            step = RATE * _tree(np.bincount(b[:, j], g, BINS), np.bincount(b[:, j], h, BINS))
            model.tables[j] += step
            total += step[b[:, j]]

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = _coarse(b[:, pair[0]]) * PAIR_BINS + _coarse(b[:, pair[1]])
        g, h = slopes()
        shape = (PAIR_BINS, PAIR_BINS)
        return cell, *(np.bincount(cell, v, PAIR_BINS**2).reshape(shape) for v in (g, h))

    gains = {pair: _pair_tree(*grid(pair)[1:])[1] for pair in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(ROUNDS // 4):
        for pair, table in model.pairs.items():
            cell, g, h = grid(pair)
            step = RATE * _pair_tree(g, h)[0]
            table += step
            total += step.ravel()[cell]
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most ``sample`` labelled documents outside the held-out part."""
    labelled = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = labelled.join(F.broadcast(training_sample(labelled, sample)), "doc_id")

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(t) for t in texts], dtype=object)

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most `sample` rows
    rows = texts.select(measured("text").alias("x"), "quality").toPandas()
    x = np.stack(rows.x) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*x.T, rows.quality))  # the same model whatever order the rows come in
    return fit_model(x[order], rows.quality.to_numpy(float)[order])


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, between 0 and 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with memory_returned():
            for texts in batches:
                yield pd.Series(model.score(np.array([features_of(t) for t in texts]).reshape(-1, len(FEATURES))), dtype=float)

    return docs.withColumn("score", scored("text"))
