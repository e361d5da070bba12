"""Standard runs over small written tables, against plain Python versions of what they return."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from powercohort.llm import jobs
from powercohort.llm.tables import held_out

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_severity_follows_the_given_labels(spark, tmp_path):
    """Made-up words stand for toxic ones; only some documents have a label, one of them null."""
    text = F.expr("CASE WHEN id = 0 THEN NULL WHEN id = 1 THEN '' WHEN id % 5 = 2 THEN 'a zork blarg day' ELSE concat('a good day ', id % 7) END")
    docs = spark.range(400).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("x").alias("severity"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    toxic = F.when(F.col("doc_id") != 3, (F.col("doc_id") % 5 == 2).cast("int")).alias("toxic")
    docs.where("doc_id < 300").select("doc_id", toxic).write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.document_severity(spark, str(tmp_path))
    assert found.columns == ["doc_id", "severity", "grade", "toxic"] and found.count() == 400
    assert found.where(held_out(F.col("doc_id")) | (F.col("doc_id") >= 300)).where(F.col("toxic") != (F.col("doc_id") % 5 == 2)).count() == 0
    assert found.where("severity < 0 OR severity > 1").count() == 0


def test_benchmark_overlap_equals_a_plain_search(spark, tmp_path):
    items = [("b", PASSAGE), ("a", "Short item!"), ("c", "..."), ("d", None), ("e", PASSAGE.upper())]
    texts = [None, "", "no match here", f"so {PASSAGE}; and a SHORT, item", PASSAGE[4:], "short short item item", PASSAGE.replace("six", "6")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    words = lambda t: WORDS.findall((t or "").lower())
    expected = {}
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item, passage in items:
            whole = words(passage)
            size = min(10, len(whole))
            windows = {tuple(whole[j : j + size]) for j in range(len(whole) - size + 1)} if whole else set()
            for j in range(len(doc) - size + 1):
                if tuple(doc[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(doc), len(hit), len(found), digest, bool(hit))
    assert {r[0]: tuple(r[1:6]) for r in jobs.benchmark_overlap(spark, str(tmp_path)).collect()} == expected
    assert expected[3][1] == 14 and expected[4][1] == 11


def test_vector_groups_equal_all_products(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(12, 6)), 5, axis=0) + rng.normal(scale=0.25, size=(60, 6))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(60, points[7].tolist()), (61, None), (62, [0.0] * 6), (63, [float("nan")] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = np.array([v for _, v in rows[:61]])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = (usable @ usable.T >= 0.9) & ~np.eye(61, dtype=bool)
    group = np.arange(61)
    for _ in range(61):
        group = np.minimum(group, np.where(near, group, 61).min(axis=1))
    expected = {i: (int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(61)} | {i: (0, i, True) for i in (61, 62, 63)}
    found = jobs.near_duplicate_vectors(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert 0 < near.sum() < 61 * 30
