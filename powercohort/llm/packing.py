"""Training sequences by binary decomposition: no padding, and no sequence that crosses documents.

A document's tokens are cut into as many full sequences as they fill, and the rest into pieces whose lengths are the powers
of two that add up to it.  Each piece is a sequence of its own.  Sequences of equal length form a bucket, from which a
trainer draws its batches, so none needs padding.

A null or empty text is a document of one token, the one that ends every document.  Texts may be of any length and may
repeat; each row is packed on its own, and other columns are kept unless they have the name of a new one.  No documents give
no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.bpe import byte_letters
from powercohort.llm.tables import memory_returned

#: The longest sequence, a power of two.
SEQUENCE = 2048
#: The token that ends every document.
END = 1
#: How byte-level vocabularies cut a text before they join bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Chunks that a task remembers at most before it starts anew.
REMEMBERED = 300_000
ID_BYTES = 4


class ByteEncoder(dict):
    """Encodes texts with a byte-level tokenizer file; as a dictionary it remembers the ids of chunks between blanks."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(to_byte[x] for x in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[chunk] = self._ids(chunk)
        return ids

    def _plain(self, text: str) -> bytes:
        if "  " in text:  # blanks in a row belong together
            return self._ids(text)
        first, *others = text.split(" ")
        # A single blank always starts a new piece with what follows it.
        return self[first] + b"".join([self[" " + x] for x in others])

    def encode(self, text: str | None) -> bytes:
        """Packed little-endian unsigned 32-bit ids of a whole text."""
        if not text:
            return b""
        if self.cut is None or not self.cut.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or (self._plain(part) if part else b"") for part in self.cut.split(text))


class ByteTokenizer:
    """A tokenizer file's text, shared with the tasks."""

    def __init__(self, docs: DataFrame, vocabulary_file: str | Path) -> None:
        source = Path(vocabulary_file).read_text(encoding="utf-8")
        self.shared: Broadcast = docs.sparkSession.sparkContext.broadcast(source)

    def __getstate__(self) -> dict:
        return {"shared": self.shared}

    @cached_property
    def encoder(self) -> ByteEncoder:
        return ByteEncoder(self.shared.value)


def document_tokens(text: Column, tokenizer: ByteTokenizer, end: int = END) -> Column:
    """Ids of a whole text and the ending id, as binary of little-endian unsigned 32-bit integers."""
    closing = np.uint32(end).astype("<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = tokenizer.encoder
        with memory_returned(encoder):
            for texts in batches:
                yield pd.Series([encoder.encode(t) + closing for t in texts], dtype=object)

    return encoded(text)


def pieces(n_tokens: Column, longest: int = SEQUENCE) -> Column:
    """Where a document of so many tokens is cut: an array of (``start``, ``length``), longest pieces first."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    n = n_tokens.cast("long")
    rest, full = n % longest, F.floor(n / longest)
    piece = lambda start, length: F.struct(start.cast("long").alias("start"), F.lit(length).cast("long").alias("length"))
    whole = F.when(full > 0, F.transform(F.sequence(F.lit(0), full - 1), lambda k: piece(k * longest, longest)))
    powers = [1 << k for k in reversed(range(longest.bit_length() - 1))]
    # Before a power come all greater ones that the number holds.
    parts = [F.when(rest.bitwiseAND(p) > 0, piece(n - rest % (2 * p), p)) for p in powers]
    return F.concat(F.coalesce(whole, F.array().cast("array<struct<start:long,length:long>>")), F.array_compact(F.array(*parts)))


def pack(docs: DataFrame, tokens: str = "tokens", longest: int = SEQUENCE) -> DataFrame:
    """One row per sequence: ``start`` and ``length`` in its document, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``docs`` has packed token ids in the column ``tokens``, which is left out.  Every sequence is one piece, so ``offset`` is
    zero.  Ids of sequences are distinct but not consecutive; they depend on the partitions of ``docs``, so store the
    result before using them.
    """
    new = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset"}
    kept = [c for c in docs.columns if c.lower() not in new | {tokens.lower()}]
    n_tokens = (F.length(tokens) / ID_BYTES).cast("long")
    cut = docs.select(*kept, tokens, n_tokens.alias("doc_tokens")).withColumn("piece", F.explode(pieces(F.col("doc_tokens"), longest)))
    at, size = (F.col("piece.start") * ID_BYTES + 1).cast("int"), (F.col("piece.length") * ID_BYTES).cast("int")
    return cut.select(
        *kept, "piece.start", "piece.length", F.substring(tokens, at, size).alias("ids"), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, so that a reader gets batches of equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
