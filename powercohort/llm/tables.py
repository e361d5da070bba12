"""Shared helpers: stored intermediate tables, the training split, and word counts over a corpus."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.session import scratch_path

HELD_OUT_REMAINDER = 2


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The copy survives lost executors, is not recomputed by later actions, and has a
    known size, so the planner can decide safely whether to broadcast it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def memory_returned(*remembered: dict) -> Iterator[None]:
    """For the body of a task: empty what it has remembered and hand freed memory back to the system.

    Spark reuses Python workers, which otherwise keep the memory of their largest task while others run.
    """
    try:
        yield
    finally:
        for x in remembered:
            x.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):  # GNU systems only
            libc.malloc_trim(0)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from (a null id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def training_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` values of ``doc_id`` outside the held-out part, picked by hash, the same on every run."""
    ids = rows.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The ``limit`` most frequent lower-case letter runs that texts hold more than once, ties in alphabetical order.

    A count of words by order of magnitude first tells how frequent the last of them is.  Only words at least as frequent
    are sorted, so that what reaches the driver doesn't grow with the number of partitions.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "word-counts")
    magnitudes = counts.groupBy(F.floor(F.log2("n") * 16).alias("magnitude")).agg(
        F.count("*").alias("words"), F.min("n").alias("least")
    )
    least, found = 0, 0
    for r in magnitudes.orderBy(F.desc("magnitude")).collect():  # 16 rows for each doubling of the count
        if found < limit:
            least, found = r.least, found + r.words
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(limit)
    return [r.word for r in top.collect()]
