"""Passages of benchmark items inside training documents, found by winnowed word fingerprints.

Of each run of neighbouring word k-gram hashes the smallest is kept, on both sides.  Any shared passage as long as a
window then shares a kept hash, so joining these finds every document worth a closer look.  There, the hits are
extended to whole windows, compared word by word.

A window is ``window`` consecutive words of an item, or the whole of a shorter item.  Words are runs of ASCII letters
and digits and of all other non-ASCII characters; A-Z count as a-z.  Null and empty texts have no words.  Repeated
documents each keep their row; items that repeat an id count once; an item without an id marks words but is not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import stored

WINDOW = 10
GRAM = 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The compared words of a text, in order; an empty array for null."""
    lower = F.translate(text, UPPER, UPPER.lower())
    found = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _each(n: Column, size: int, f) -> Column:
    """``f`` of every start (from 1) of ``size`` neighbours among ``n``; none if there are fewer."""
    return F.when(n >= size, F.transform(F.sequence(F.lit(1), n - size + 1), f)).otherwise(F.array())


def winnowed(tokens: Column, window: int) -> Column:
    """Distinct hashes of which every ``window`` consecutive words contain at least one."""
    size = min(GRAM, window)
    span = window - size + 1
    hashes = _each(F.size(tokens), size, lambda i: F.xxhash64(F.lit(window), F.slice(tokens, i, size)))
    if span == 1:
        return F.array_distinct(hashes)
    # The hashes stand in an array of their own, made once for each text.
    least = F.transform(F.array(hashes), lambda h: _each(F.size(h), span, lambda i: F.array_min(F.slice(h, i, span))))
    return F.array_distinct(F.element_at(least, 1))


def _windows(tokens: Column, window: int) -> Column:
    return _each(F.size(tokens), window, lambda i: F.struct(
        i.alias("start"), F.lit(window).alias("length"), F.array_join(F.slice(tokens, i, window), " ").alias("passage")
    ))


def _same(a: DataFrame, b: DataFrame) -> Column:
    """The same document with the same text; ids may be null or repeat."""
    return a.doc_id.eqNullSafe(b.doc_id) & (a["__version"] == b["__version"])


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__version", F.xxhash64(F.coalesce("text", F.lit(""))))


def _hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The documents that share a window with an item: hit words, and the items' ids."""
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    texts = stored(texts.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window))), "items")
    lengths = sorted(r.length for r in texts.select("length").distinct().collect()) or [window]  # at most `window` numbers

    def each_length(f) -> Column:
        """``f`` of a document's words for each window length that an item has."""
        return F.flatten(F.array(*[f(F.col("words"), n) for n in lengths]))

    def own_length(f) -> Column:
        """``f`` of an item's words for its own window length."""
        return F.coalesce(*[F.when(F.col("length") == n, f(F.col("words"), n)) for n in lengths])

    # Stored tables have a known size, by which Spark decides whether to broadcast them.
    prints = stored(texts.select(F.explode(own_length(winnowed)).alias("print")).distinct(), "prints")
    passages = texts.select("item_id", F.explode(own_length(_windows)).alias("w")).groupBy("w.passage")
    passages = stored(passages.agg(F.collect_set("item_id").alias("items")), "passages")

    docs = docs.select("doc_id", "text", "__version")
    tokens = docs.select("doc_id", "__version", words(F.col("text")).alias("words"))
    kept = tokens.select("doc_id", "__version", F.explode(each_length(winnowed)).alias("print"))
    suspects = stored(kept.join(prints, "print", "left_semi").select("doc_id", "__version").distinct(), "suspects")
    suspected = docs.join(suspects, _same(docs, suspects), "left_semi").withColumn("words", words(F.col("text")))
    found = suspected.select("doc_id", "__version", F.explode(each_length(_windows)).alias("w")).select("doc_id", "__version", "w.*")
    hits = found.join(passages, "passage").groupBy("doc_id", "__version").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1))))
    return stored(hits.select(
        "doc_id", "__version", F.size(covered).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    ), "hits")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` words inside shared windows, and the ``items`` found."""
    docs = _prepared(docs.select("doc_id", "text"))
    hits = _hits(docs, items, window)
    counted = docs.select("doc_id", "__version", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, _same(counted, hits), "left").select(
        counted.doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that share a window with any item."""
    docs = _prepared(docs)
    hits = _hits(docs, items, window)
    return docs.join(hits, _same(docs, hits), "left_anti").drop("__version")
