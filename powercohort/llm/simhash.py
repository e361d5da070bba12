"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority vote of the hashes of all word shingles.
Fingerprints are cut into blocks; two that differ in at most ``max_bits`` bits agree on all blocks but
``max_bits``, whichever these are, so joining on every choice of the other blocks finds each close pair.

A null or empty text, or one of white space only, has fingerprint zero and is linked like any other.  Repeated rows
keep their rows and share a fingerprint; a null ``doc_id`` is never a component's id unless no other id exists in it.
No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import memory_returned, stored
from powercohort.operators.components import connected_components

SEED = 42
BLOCKS = 8


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; only A-Z are lower-cased and only ASCII space separates."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with memory_returned():
            for texts in batches:
                yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks that keep all but ``max_bits`` of the blocks, for each choice of the blocks left out."""
    cuts = np.linspace(0, 64, BLOCKS + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(blocks) - sum(left_out) for left_out in combinations(blocks, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join all those within ``max_bits`` bits into components.

    ``prints`` holds distinct fingerprints in column ``print``.  The bits that a group leaves open are few
    (16 for two of eight blocks), so no group can grow past a fixed size.  Groups return a link for each
    fingerprint they attach, not all their pairs.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
        for i, m in enumerate(_block_masks(max_bits))
    ]))
    # Each print becomes many rows, so the prints are first dealt out over all partitions.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = prints.repartition(tasks).select("print", keys.alias("key")).groupBy("key").agg(F.collect_set("print").alias("members"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def verified(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for members in batches:
            yield pd.Series([_attach(np.sort(m), max_bits) for m in members], dtype=object)

    links = groups.where(F.size("members") > 1).select(F.explode(verified("members")).alias("link"))
    return links.select("link.a", "link.b").distinct()


def _attach(prints: np.ndarray, max_bits: int) -> list[dict]:
    """Walk through the close pairs of one group breadth first; return one verified link for each print reached."""
    links, left = [], prints
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            here, reached = reached[0], reached[1:]
            near = np.bitwise_count((left ^ here).view(np.uint64)) <= max_bits
            links += [{"a": int(here), "b": int(x)} for x in left[near]]
            reached, left = np.concatenate([reached, left[near]]), left[~near]
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``print`` and ``component_id``, the smallest ``doc_id`` reachable by links."""
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "simhash")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(classes.select("print"), max_bits))
    rooted = stored(
        classes.join(roots.withColumnRenamed("node", "print"), "print", "left")
        .withColumn("root", F.coalesce("root", "print")), "simhash-classes",
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each component; ids may be null or repeat."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "simhash-rows")
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle, max_bits)
    others = stored(found.where("doc_id <> component_id").select(F.col("doc_id").alias("__row")), "simhash-others")
    return rows.join(others, "__row", "left_anti").drop("__row")
