"""Language of whole texts: known words first, then ever shorter character n-grams for the others.

Word and n-gram frequencies per language are counted by Spark over a bounded sample of labelled documents.
A text's score sums the log frequencies of all its words, so the languages' posterior follows.  A word that isn't known
counts by the mean over its known n-grams of the greatest length that has any; so does a long run of letters without blanks.

A text that is null or has no letter gives ``und`` with score 0.  Repeated rows get the same answer; ties go to the
alphabetically first language.  Rows without ``lang`` or ``doc_id`` teach nothing; with no labelled rows at all, every
answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import memory_returned, training_sample

UNKNOWN = "und"
SAMPLE = 20_000
WORDS = 50_000
GRAMS = 50_000
LONGEST = 5
LETTERS = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language (columns) of words and n-grams; the rows are found by the dictionaries."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _counts(words: DataFrame, unit: Column, limit: int, languages: list[str]) -> pd.DataFrame:
    """Counts per unit and language of the ``limit`` most frequent units."""
    counted = words.select("lang", F.explode(unit).alias("unit"), "n").groupBy("unit").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}")
                                     for i, x in enumerate(languages)],
    )
    return counted.orderBy(F.desc("total"), "unit").limit(limit).toPandas()


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample`` labelled documents outside the held-out part."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    picked = labelled.join(F.broadcast(training_sample(labelled, sample)), "doc_id", "left_semi")  # at most `sample` ids
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    words = picked.select("lang", word).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    padded = F.concat(F.lit("^"), F.col("word"), F.lit("$"))

    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(padded, i, F.lit(size)))

    tables = [_counts(words, F.array("word"), WORDS, languages)] + [
        _counts(words, grams_of(n), GRAMS, languages) for n in range(1, LONGEST + 1)
    ]
    words.unpersist()
    scores = []
    for t in tables:
        n = t.iloc[:, 2:].to_numpy(float) + 0.5
        scores.append(np.log(n / n.sum(0)) if len(n) else np.zeros((0, len(languages))))
    grams = pd.concat([t.unit for t in tables[1:]])
    known = {w: i for i, w in enumerate(tables[0].unit)}
    return LanguageModel(
        languages, known, {g: i + len(known) for i, g in enumerate(grams)}, np.concatenate(scores).astype(np.float32)
    )


def _known_grams(word: str, model: LanguageModel) -> list[int]:
    """Rows of a word's n-grams, of the greatest length of which any is known."""
    padded, row = f"^{word}$", model.grams.get
    for n in range(min(LONGEST, len(padded)), 0, -1):
        if rows := [r for i in range(len(padded) - n + 1) if (r := row(padded[i : i + n])) is not None]:
            return rows
    return []


def answer(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a text, and its posterior probability."""
    words = LETTERS.findall((text or "").lower())
    if not words or not model.languages:
        return UNKNOWN, 0.0
    rows = list(map(model.words.get, words))
    total = model.scores[[r for r in rows if r is not None]].sum(0, dtype=float) if any(r is not None for r in rows) else 0.0
    if grams := [g for w, r in zip(words, rows, strict=True) if r is None and (g := _known_grams(w, model))]:
        sizes = np.fromiter(map(len, grams), np.int64)
        total = total + (1 / np.repeat(sizes, sizes)) @ model.scores[list(chain.from_iterable(grams))]
    odds = np.exp(np.zeros(len(model.languages)) + total - np.max(total))
    return model.languages[int(odds.argmax())], float(odds.max() / odds.sum())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by WORDS and GRAMS

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with memory_returned():
            for texts in batches:
                yield pd.DataFrame([answer(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("__found", languages("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
