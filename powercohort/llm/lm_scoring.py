"""Cross-entropy difference: how much better a target model predicts a document than a background model.

Both are word-pair models over every word of the corpus.  The target model counts the pairs of chosen documents, the
background model those of the whole corpus.  A pair backs off to the frequency of its second word, and that to a uniform one.

The models are matched: they share one vocabulary, and the counts of the larger one are scaled down to the size of the
smaller one, so that both lean on the back-off equally.  No document is scored by its own words: its counts are taken out of
both models first.  What is left tells whether a text is like the target, not whether it is part of it.

Counts grow with the corpus, so they are never gathered in one place.  Texts are indexed in blocks; each block sends its
distinct pairs and words, with its own counts, to buckets by hash, and each bucket answers with the counts of all blocks.
A message is a packed part of a block, so there are far fewer of them than pairs.  Words and pairs are told apart by
64-bit hashes.

A text without words, null or empty, has no tokens and null losses.  Repeated rows count each time and get the same
scores.  Texts may be of any length; a block holds at least one.  If nothing is chosen as target, both models are uniform.
Other columns are kept, unless they have the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercohort.llm.tables import memory_returned, stored

PRIOR = 20.0
#: Words in a block of texts, and words of the corpus for each bucket of counts.
BLOCK = 2_000_000
BUCKET = 2_000_000
LEAST_BUCKETS = 48
REMEMBERED = 200_000
WORDS = regex.compile(r"\p{L}+")
SCORES = "n_words long, target_loss double, background_loss double, loss_difference double"


class WordHashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        digest = blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        self[word] = h = int.from_bytes(digest, "little", signed=True)
        return h

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, WORDS.findall((text or "").lower())), np.int64)


def _pack(x: np.ndarray) -> bytes:
    return x.nbytes.to_bytes(8, "little") + pa.compress(x.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One well spread hash for two, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019) + b
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Units:
    """What a block needs counts of: its distinct pairs, its words, and its words as the first of a pair.

    ``pair``, ``word`` and ``first`` say for each word of the texts where its counts stand.
    """

    def __init__(self, vocabulary: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> None:
        known = np.append(vocabulary.view(np.uint64), np.uint64(0))  # the last stands for the beginning of a text
        first = np.concatenate([[len(vocabulary)], places[:-1]])[: len(places)]
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = len(vocabulary)
        pairs, self.pair = np.unique(_mixed(known[first], known[places]), return_inverse=True)
        self.word, self.first = places + len(pairs), first + len(pairs) + len(known)
        hashes = np.concatenate([pairs, known, _mixed(known, np.uint64(1))])
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """Occurrences of each unit among the words that ``chosen`` is true for, in the order of ``hashes``."""
        at = np.concatenate([x[chosen] for x in (self.pair, self.word, self.first)])
        return np.bincount(at, minlength=len(self.order))[self.order]


def own_counts(at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how often its unit occurs in its own text."""
    _, which, counts = np.unique(text * (at.max(initial=0) + 1) + at, return_inverse=True, return_counts=True)
    return counts[which]


def losses(pair: np.ndarray, first: np.ndarray, word: np.ndarray, words: np.ndarray | int, vocabulary: int, scale: float = 1.0) -> np.ndarray:
    """Losses in nats, from the counts of pairs, their first and second words, and all words; and the number of distinct words.

    All counts are multiplied by ``scale``.
    """
    single = (word * scale + 1) / (words * scale + vocabulary)
    return -np.log((pair * scale + PRIOR * single) / (first * scale + PRIOR))


def _blocks(docs: DataFrame, is_background: Column) -> DataFrame:
    """One row per block of texts: the other columns of its documents, and its words as places in its vocabulary."""
    new = {"text", *(x.split()[0] for x in SCORES.split(", "))}
    rows = docs.select(
        F.struct(*[x for x in docs.columns if x.lower() not in new]).alias("doc"), "text",
        F.coalesce(is_background, F.lit(False)).alias("background"),
    )
    lists = [T.StructField(x, T.ArrayType(rows.schema[x].dataType)) for x in ("doc", "background")]
    schema = T.StructType([*lists, *T.StructType.fromDDL(
        "block long, lengths array<long>, vocabulary array<long>, places binary, n_background long"
    )])

    def block(number: int, parts: list[pa.RecordBatch], hashes: list[np.ndarray]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        lengths = np.array([len(h) for h in hashes])
        vocabulary, places, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # small numbers for frequent words take less room
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        own = [whole(table[x].combine_chunks() if table[x].num_chunks != 1 else table[x].chunk(0)) for x in ("doc", "background")]
        total = int(lengths[table["background"].to_numpy()].sum())
        return pa.RecordBatch.from_arrays([
            *own, pa.array([(TaskContext.get().partitionId() << 32) + number]), whole(pa.array(lengths)),
            whole(pa.array(vocabulary[order])), pa.array([_pack(rank[places])], pa.binary()), pa.array([total]),
        ], names=schema.names)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, size, parts, hashes = WordHashes(), 0, 0, [], []
        with memory_returned(known):
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    part = batch.slice(at, 200)
                    parts.append(part.select(["doc", "background"]))
                    hashes += map(known.of, part.column("text").to_pylist())
                    size += sum(map(len, hashes[-part.num_rows :]))
                    if size >= BLOCK:
                        yield block(number, parts, hashes)
                        number, size, parts, hashes = number + 1, 0, [], []
            if parts:
                yield block(number, parts, hashes)

    return stored(rows.mapInArrow(indexed, schema), "text-blocks")


def score(docs: DataFrame, targets: DataFrame, is_background: Column | None = None, key: str = "doc_id") -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, both mean losses per word, and ``loss_difference`` (lower: closer to the target).

    ``targets`` names the chosen documents in the column ``key``.  Only these names meet the documents, never texts.
    Documents for which ``is_background`` doesn't hold are scored, but neither model counts them.
    """
    blocks = _blocks(docs, F.lit(True) if is_background is None else is_background)
    each = F.posexplode(F.arrays_zip(F.col(f"doc.{key}").alias("id"), F.col("lengths").alias("n"), "background")).alias("at", "text")
    texts = blocks.select("block", each).where("text.background").select("block", "at", F.col("text.id").alias(key), "text.n")
    chosen = texts.join(targets.select(key).distinct(), key, "left_semi").groupBy("block").agg(
        F.collect_list("at").alias("chosen"), F.sum("n").alias("n_target")
    )
    chosen = stored(chosen, "target-texts")
    n_target = chosen.agg(F.coalesce(F.sum("n_target"), F.lit(0))).first()[0]
    n_background = blocks.agg(F.coalesce(F.sum("n_background"), F.lit(0))).first()[0]
    vocabulary = blocks.select(F.explode("vocabulary").alias("word")).agg(F.count_distinct("word")).first()[0]
    least = min(n_target, n_background)
    models = [(n, least / n if n else 0.0) for n in (n_target, n_background)]
    buckets = LEAST_BUCKETS + n_background // BUCKET

    def read(r: dict) -> tuple[Units, np.ndarray, np.ndarray, list[np.ndarray]]:
        """A block's units, the lengths of its texts, each word's text, and the words that either model counts."""
        lengths = np.array(r["lengths"], np.int64)
        units = Units(np.array(r["vocabulary"], np.int64), _unpack(r["places"], np.int32), lengths)
        target = np.zeros(len(lengths), bool)
        target[np.array(r["chosen"] or [], np.int64)] = True
        text = np.repeat(np.arange(len(lengths)), lengths)
        return units, lengths, text, [target[text], np.array(r["background"], bool)[text]]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memory_returned():
            for batch in batches:
                for i in range(batch.num_rows):
                    r = batch.slice(i, 1).to_pylist()[0]
                    units, _, _, counted = read(r)
                    counts = [units.counts(x) for x in counted]
                    bucket = (units.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                    present, starts = np.unique(bucket, return_index=True)
                    yield pa.RecordBatch.from_pylist([
                        {"block": r["block"], "bucket": int(b), "hashes": _pack(np.diff(units.hashes[i:j], prepend=np.uint64(0))),
                         "target": _pack(counts[0][i:j]), "background": _pack(counts[1][i:j])}
                        for b, i, j in zip(present, starts, [*starts[1:], len(bucket)], strict=True)
                    ])

    def answered(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in group.hashes]
        ends = np.cumsum([len(x) for x in hashes])[:-1]
        distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
        out = group[["block", "bucket"]].copy()
        for x in ("target", "background"):
            own = np.concatenate([_unpack(c, np.int64) for c in group[x]])
            sums = np.bincount(at, own, len(distinct)).astype(np.int64)
            out[x] = [_pack(c) for c in np.split(sums[at], ends)]
        return out

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        r = block.drop_columns(["doc"]).to_pylist()[0]
        units, lengths, text, counted = read(r)
        answers, means = answers.sort_by("bucket"), []
        for x, inside, (n, scale) in zip(("target", "background"), counted, models, strict=True):
            counts = np.empty(len(units.order), np.int64)
            counts[units.order] = np.concatenate([_unpack(c, np.int64) for c in answers[x].to_pylist()])
            others = [counts[at] - inside * own_counts(at, text) for at in (units.pair, units.first, units.word)]
            each = losses(*others, n - inside * lengths[text], vocabulary, scale)
            means.append(np.bincount(text, each, len(lengths)) / np.maximum(lengths, 1))
        found = [pa.array(x, mask=lengths == 0) for x in (*means, means[0] - means[1])]
        docs = block["doc"].combine_chunks()
        docs = (docs.chunk(0) if isinstance(docs, pa.ChunkedArray) else docs).flatten()
        return pa.Table.from_arrays([*docs.flatten(), pa.array(lengths), *found], names=schema.names)

    schema = T.StructType([*blocks.schema["doc"].dataType.elementType, *T.StructType.fromDDL(SCORES)])
    whole = blocks.join(chosen.select("block", "chosen"), "block", "left")
    parts = ["block", "lengths", "vocabulary", "places", "background", "chosen"]
    message = "block long, bucket long, {}target binary, background binary"
    counts = whole.select(parts).mapInArrow(asked, message.format("hashes binary, "))
    answers = counts.groupBy("bucket").applyInPandas(answered, message.format(""))
    return whole.select(*parts, "doc").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)
