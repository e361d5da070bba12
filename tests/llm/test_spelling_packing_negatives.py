"""Spelling variants, packing and hard negatives against brute force, and what they do with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from powercohort.llm import hard_negatives, packing, spelling

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_edit_apart(u: str, v: str) -> bool:
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v, strict=True)) == 1
    short, long = sorted((u, v), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("share", [20, spelling.SHARE])
def test_variants_equal_brute_force(spark, monkeypatch, share):
    """Words of few letters have many near words, ties, and shares that must be cut."""
    monkeypatch.setattr(spelling, "SHARE", share)
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé😀"), rng.choice([0, 1, 2, 5, 6, 7]))): int(rng.integers(1, 40)) for _ in range(400)}
    words |= {"x" * 5000: 9, "x" * 4999: 2, "x" * 2500 + "y" + "x" * 2499: 1}
    rows = [(w, n, "other") for w, n in words.items()] + [(None, 5, "other")]
    found = {r.word: r for r in spelling.variants(spark.createDataFrame(rows, "word string, n long, near string")).collect()}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None
    assert set(found) == set(words)
    for w, r in found.items():
        root = w
        while form[root] is not None:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[w], len(near[w]), form[w], words.get(form[w]), root)


def test_vocabulary_counts_runs_of_letters(spark):
    texts = [(1, "Größe größe GRÖSSE thing-thing"), (2, "Größe THING th1ng"), (3, None), (4, ""), (None, "thing thing"), (5, "word word word")]
    found = spelling.vocabulary(spelling.runs(spark.createDataFrame(texts, "doc_id long, text string")))
    # Only A to Z are lower-cased, and "word" is too short.
    assert {(r.word, r.n) for r in found.collect()} == {("größe", 3), ("thing", 5)}
    assert spelling.variants(found.where("false")).count() == 0


TEXTS = [
    None, "", " ", "  a", "a   b ", "x\n y\n\n  z\t ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "it's  'tis we'll", "é　 x",
    "a \x1c b", "12 345 a1b2 😀 😀", "word " * 9000, "x" * 3000, "word word",
]


def test_pieces_hold_every_token_once(spark):
    reference = Tokenizer.from_file(BYTE_FILE)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, start string")
    tokenizer = packing.ByteTokenizer(docs, BYTE_FILE)
    tokens = docs.select("doc_id", "start", packing.document_tokens(F.col("text"), tokenizer).alias("tokens"))
    found = packing.pack(tokens).toPandas()
    assert found.sequence_id.is_unique and (found.offset == 0).all() and found.length.max() == packing.SEQUENCE
    assert all(n & (n - 1) == 0 for n in found.length) and (found.length * 4 == found.ids.map(len)).all()
    for i, text in enumerate(TEXTS + TEXTS):
        mine = found[found.doc_id == i].sort_values("start")
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert np.frombuffer(b"".join(mine.ids), "<u4").tolist() == ids and (mine.doc_tokens == len(ids)).all()
        assert mine.start.tolist() == (mine.length.cumsum() - mine.length).tolist()
        short = mine.length[mine.length < packing.SEQUENCE]
        assert short.is_unique and short.is_monotonic_decreasing
    assert packing.pack(tokens.where("false")).count() == 0


def test_buckets_hold_equal_lengths(spark, tmp_path):
    tokens = spark.range(20).select("id", F.repeat(F.lit("abcd"), F.col("id").cast("int")).cast("binary").alias("tokens"))
    packing.write_buckets(packing.pack(tokens, longest=4), str(tmp_path / "packed"))
    assert {p.name for p in (tmp_path / "packed").glob("length=*")} == {"length=1", "length=2", "length=4"}
    back = spark.read.parquet(str(tmp_path / "packed"))
    assert back.agg(F.sum("length")).first()[0] == sum(range(20))
    assert back.where("length * 4 <> length(ids)").count() == 0


def negatives_by_brute_force(rows, every: int):
    """All scores of every anchor, in plain Python integers."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows}
    out = set()
    for i, (label, mine) in whole.items():
        if i % every:
            continue
        scores = {j: sum(a * b for a, b in zip(mine, v, strict=True)) for j, (_, v) in whole.items() if len(v) == len(mine)}
        order = sorted(scores, key=lambda j: (-scores[j], j))
        for p in [j for j in order if j != i and whole[j][0] == label][:5]:
            near = [j for j in order if whole[j][0] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out |= {(i, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(near[:5])}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    """Clustered vectors, ties, equal rows and a second width, in several blocks; large ones leave exact doubles behind."""
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", (60, 60))
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 15)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(3)), (scale * (centres[i % 4] + rng.normal(size=6) / 5)).tolist()) for i in range(200)]
    rows += [(200 + i, i % 3, rows[i][2]) for i in range(30)] + [(300 + i, i % 2, [0.5 * scale, scale * i]) for i in range(12)]
    rows += [(400, 0, [0.0] * 6), (401, 1, [0.0] * 6)]
    unusable = [(500, None, [1.0] * 6), (505, 1, None), (510, 1, []), (515, 1, [1.0, None]), (520, 1, [float("nan")] * 6),
                (525, 0, [float("inf")] * 6), (530, 0, [1e300] * 6), (None, 0, [1.0] * 6), rows[0]]
    table = spark.createDataFrame([(*r, 1.5) for r in rows + unusable], "vec_id long, label int, embedding array<double>, length double")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == negatives_by_brute_force(rows, 5)


def test_no_negatives_without_rows(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0
