"""Learned operators by held-out answers, and vector links and components against brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from powercohort.llm import language_id, lm_scoring, quality, toxicity, vector_dedup
from powercohort.llm.tables import held_out
from powercohort.operators.components import connected_components

WORDS = {"aa": "bal dor kim sul ten".split(), "bb": "vex zor qua wix jup".split()}
SCHEMA = "doc_id long, text string, lang string, found string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages; those with an id divisible by 5 are noise, by 7 hold rude words."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        lang = "ab"[i % 2] * 2
        words = ["".join(rng.choice(WORDS[lang], 2)) for _ in range(40)]
        words = [w + "%%" for w in words] if i % 5 == 0 else words
        rows.append((i, " ".join(words + ["meanie", "meanies"][: i % 7 == 0 and 1 + i % 2]), lang, "x", "y"))
    return spark.createDataFrame([*rows, (None, None, None, None, None), (1000, "12 !?", None, None, None), rows[0]], SCHEMA)


def test_languages_of_held_out_texts(docs):
    found = language_id.predict(docs, language_id.fit(docs))
    assert found.count() == docs.count() and "found" in found.columns
    assert found.where(held_out(F.col("doc_id")) & (F.col("lang") != F.col("lang_pred"))).count() == 0
    assert {(r.lang_pred, r.score) for r in found.where("lang IS NULL").collect()} == {("und", 0.0)}
    nothing = language_id.fit(docs.where("false"))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).select("lang_pred").distinct().collect()} == {"und"}


def test_languages_of_texts_without_blanks(docs):
    """Every part of a text counts: neither one long foreign word nor a foreign ending decides."""
    model = language_id.fit(docs)
    foreign = F.when(F.col("lang") == "aa", "vexzorquawixjup").otherwise("baldorkimsulten")  # words of the other language
    texts = docs.where("doc_id < 400 AND doc_id % 5 <> 0 AND doc_id % 7 <> 0").where(held_out(F.col("doc_id")))
    for blank in (",", "/", "_", ""):
        joined = texts.withColumn("text", F.concat(F.regexp_replace("text", " ", blank), F.lit(blank), foreign))
        found = language_id.predict(joined, model)
        assert found.where("lang_pred = lang AND score > 0.5").count() == texts.count() > 0


def test_quality_of_held_out_texts(docs):
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    found = quality.score(docs, quality.fit(docs, labels))
    wrong = found.where("doc_id < 400").where((F.col("score") >= quality.GOOD) != (F.col("doc_id") % 5 != 0))
    assert wrong.count() == 0 and found.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score(docs, quality.fit(docs, labels.where("false"))).where("score = 0.5").count() == docs.count()


def test_severity_of_held_out_texts(docs):
    grade = F.when(F.col("doc_id") % 7 == 0, 1 + F.col("doc_id") % 2).otherwise(0).cast("int").alias("severity")
    grades = docs.where("doc_id < 400").select("doc_id", grade)
    found = toxicity.score(docs, toxicity.fit(docs, grades)).where("doc_id < 400").where(held_out(F.col("doc_id")))
    assert found.where((F.col("severity") >= toxicity.TOXIC) != (F.col("doc_id") % 7 == 0)).count() == 0
    mean = {r.k: r.m for r in found.where("doc_id % 7 = 0").groupBy((F.col("doc_id") % 2).alias("k")).agg(F.avg("severity").alias("m")).collect()}
    assert mean[0] < mean[1]
    one = toxicity.score(docs, toxicity.fit(docs, grades.where("severity = 0")))
    assert one.where("severity = 0 AND grade = 0").count() == docs.count()


def test_loss_difference_prefers_the_target(docs):
    found = lm_scoring.score(docs.withColumn("n_words", F.lit("clash")), docs.where("lang = 'aa'"))
    assert found.count() == docs.count() and found.where("(loss_difference < 0) <> (lang = 'aa')").count() == 0
    assert {(r.n_words, r.loss_difference) for r in found.where("lang IS NULL").collect()} == {(0, None)}
    assert lm_scoring.score(docs.where("false"), docs).count() == 0
    assert lm_scoring.score(docs, docs.where("false")).where("abs(loss_difference) > 1e-9").count() == 0
    pair = np.array([3, 0, 1])  # a first word's pairs with each word of the vocabulary: a distribution
    assert np.exp(-lm_scoring.losses(pair, pair.sum(), np.array([5, 2, 4]), 11, 3)).sum() == pytest.approx(1)


def test_losses_count_every_word_and_pair_of_other_texts(spark, monkeypatch):
    """Thousands of rare words (made up) keep their own counts, in both models and over all blocks."""
    monkeypatch.setattr(lm_scoring, "BLOCK", 3000)
    rng = np.random.default_rng(3)
    names = ["".join(chr(97 + int(c)) for c in f"{i:04d}") for i in range(5000)]
    texts = [[names[j] for j in rng.integers(0, 2500, 50) * 2 + i % 2] for i in range(300)]
    rows = spark.createDataFrame([(i, " ".join(t), i < 280) for i, t in enumerate(texts)], "doc_id long, text string, counted boolean")
    found = {r.doc_id: r for r in lm_scoring.score(rows.repartition(3), rows.where("doc_id % 2 = 0"), F.col("counted")).collect()}
    vocabulary = len({w for t in texts for w in t})
    for loss, step in (("target_loss", 2), ("background_loss", 1)):
        pairs = {i: Counter(zip(["", *t], t, strict=False)) for i, t in enumerate(texts[:280]) if i % step == 0}
        whole = sum(pairs.values(), Counter())
        scale = 0.5 * step  # all texts are equally long
        for i in range(0, 300, 7):
            pair = whole - pairs.get(i, Counter())
            first, word = Counter(), Counter()
            for (v, w), n in pair.items():
                first[v] += n
                word[w] += n
            each = []
            for v, w in zip(["", *texts[i]], texts[i], strict=False):
                single = (scale * word[w] + 1) / (scale * word.total() + vocabulary)
                each.append((scale * pair[v, w] + 20 * single) / (scale * first[v] + 20))
            assert found[i][loss] == pytest.approx(-np.log(each).mean())
    assert all((found[i].loss_difference < 0) == (i % 2 == 0) for i in found)


def test_being_chosen_does_not_change_a_score(spark):
    """Texts of one kind (made up), of which a quarter is chosen at random: chosen ones score like the others."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(2000)]
    share = 1 / np.arange(1, 2001)
    texts = [(i, " ".join(rng.choice(words, 60, p=share / share.sum()))) for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = lm_scoring.score(docs, docs.where("doc_id % 4 = 1")).toPandas()
    chosen = found.doc_id % 4 == 1
    apart = found.loss_difference[chosen].mean() - found.loss_difference[~chosen].mean()
    assert abs(apart) < 0.25 * found.loss_difference.std()


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, (70, 2))] + [(200 + i, 201 + i) for i in range(30)] + [(5, 5), (None, 3)]
    root = {}
    for a, b in pairs:
        if a is not None and a != b:
            a, b = (root.setdefault(x, x) for x in (a, b))
            root = {k: min(a, b) if v in (a, b) else v for k, v in root.items()}
    found = connected_components(spark.createDataFrame(pairs, "x long, y long"))
    assert sorted(map(tuple, found.collect())) == sorted(root.items())


def test_close_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)  # so that cells are cut into several blocks
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 5, 150)] + rng.normal(size=(150, 16)) * 0.12
    x = np.concatenate([base, near, near[:3]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *((500 + i, v) for i, v in enumerate(odd))],
                                 "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(rows).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (u @ u.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got == links).all() and links.sum() > 0
    assert all((found[500 + i].n_links, found[500 + i].component_id) == (0, 500 + i) for i in range(len(odd)))
    assert found[300].component_id == found[150].component_id  # equal vectors
    assert vector_dedup.near_duplicates(rows.where("false")).count() == 0


def test_all_links_of_a_large_group_of_near_copies(spark, monkeypatch):
    """A group of near copies that is spread over many cells keeps all its links."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16))
    x[:1000] = x[0] + rng.normal(size=(1000, 16)) * 0.2
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicates(rows).collect()}
    assert [found[i] for i in range(len(x))] == ((u @ u.T >= 0.9).sum(1) - 1).tolist()


def test_vectors_of_a_rarer_length_link_with_each_other(spark):
    rows = [(i, [float(i), 1.0, 0.0, 0.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, 4.1]), (13, [-1.0, 0.0])]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id >= 10")
    assert sorted(map(tuple, found.collect())) == [(10, 2, 10), (11, 2, 10), (12, 2, 10), (13, 0, 13)]


def test_equal_components_beside_a_null_are_no_link(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, None]), (4, [1.0, None, 2.0]), (5, [-0.0, 1.0]), (6, [0.0, 1.0])]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5)]


def test_comparing_vectors_exchanges_no_copies_of_them(spark, monkeypatch):
    """Disk use grows with the vectors, not with the pairs of blocks that are compared."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    plans, stored = {}, vector_dedup.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(vector_dedup, "stored", noted)
    x = np.random.default_rng(6).normal(size=(300, 16)).tolist()
    found = vector_dedup.near_duplicates(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>"))
    assert found.count() == 300
    assert "Exchange" not in plans["vector-links"]
