"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Follows tokenizer files whose model joins byte pairs inside words, marks word
ends with a suffix, lower-cases, and drops white space.  Frequent words of the
corpus are looked up in a compiled lexicon; all others are merged exactly, pair by
pair, many words at a time, and remembered per task up to a fixed number of words.

A null text counts as empty; an empty text gives no ids.  Texts may repeat and be
of any length; each is encoded on its own, so other columns never matter.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.lexicon import Lexicon, byte_matrix, compile_lexicon
from powercohort.llm.tables import frequent_words, memory_returned

#: Pieces of a chunk without white space, as the vocabulary file's own split pattern has them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: Unicode white space; str.split() also cuts at the four separators below, which aren't.
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
LEXICON_WORDS = 50_000
#: Chunks and words that a task remembers before it starts anew.
REMEMBERED = 200_000
#: Words up to so many bytes are merged together, at most so many at once.
SHORT = 64
TOGETHER = 20_000
#: Characters of text whose new words are learned together, and whose ids are returned together.
PART = 300_000


@lru_cache(1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens and merge ranks of one tokenizer file; encodes single words by merging."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        pairs = [tuple(m) for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [self.ids[a + b] for a, b in pairs]
        self.merged = np.array(self.joined)
        letters = byte_letters()
        self.inner = np.array([self.ids[x] for x in letters])
        self.last = np.array([self.ids[x + self.suffix] for x in letters])
        self.size = max(self.ids.values()) + 1
        keys = np.array([a * self.size + b for a, b in self.ranks])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; one more than the last rank where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], len(self.joined))

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many words, each as :meth:`merge` gives them; every round joins one pair in each word."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and len(words[order[-1]]) > SHORT:
            i = order.pop()
            out[i] = self.merge(words[i].decode())
        for start in range(0, len(order), TOGETHER):
            part = order[start : start + TOGETHER]
            width = len(words[part[-1]]) + 1
            letters, lengths = byte_matrix([words[i] for i in part], width)
            ids = self.inner[letters]
            rows = np.arange(len(part))
            ids[rows, lengths - 1] = self.last[letters[rows, lengths - 1]]
            never = len(self.joined)
            ranks = self._ranks_of(ids[:, :-1], ids[:, 1:])
            ranks[np.arange(width - 1) >= lengths[:, None] - 1] = never
            done = np.zeros(ids.shape, ids.dtype)
            places = np.arange(width)
            while len(rows):
                at = ranks.argmin(1)  # the leftmost of lowest rank
                best = ranks[np.arange(len(rows)), at]
                over = best == never
                done[rows[over]] = ids[over]
                rows, ids, ranks, at, best = (x[~over] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
                each = np.arange(len(rows))
                ids[each, at] = self.merged[best]
                lengths[rows] -= 1
                left = lengths[rows]
                ids = np.take_along_axis(ids, np.minimum(places + (places > at[:, None]), width - 1), 1)
                ranks = np.take_along_axis(ranks, np.minimum(places[:-1] + (places[:-1] >= at[:, None]), width - 2), 1)
                ranks[:, -1] = never
                for i, exists in ((at, at + 1 < left), (at - 1, at > 0)):  # the new token's pairs
                    k = each[exists]
                    ranks[k, i[k]] = self._ranks_of(ids[k, i[k]], ids[k, i[k] + 1])
            packed = done[places < lengths[:, None]].astype("<u4").tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)]).tolist()
            for i, a, b in zip(part, ends, ends[1:], strict=False):
                out[i] = packed[4 * a : 4 * b]
        return out

    def merge(self, word: str) -> bytes:
        """Packed ids of a word: always join the pair of lowest rank, the leftmost first."""
        letters, data = byte_letters(), word.encode()
        ids = [self.ids[letters[b]] for b in data]
        ids[-1] = self.ids[letters[data[-1]] + self.suffix]
        ids = self._merge(ids)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, ids: list[int]) -> list[int]:
        """Keep the pairs in a heap and the neighbours in lists, for runs of any length."""
        rank_of, n = self.ranks.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(r, i) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if (r := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if j >= n or rank_of((ids[i], ids[j])) != rank:
                continue  # an earlier join has changed one side
            ids[i], ids[j] = self.joined[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((i, k), (before[i], i)):
                if left >= 0 and right < n and (r := rank_of((ids[left], ids[right]))) is not None:
                    heapq.heappush(waiting, (r, left))
        return [i for i in ids if i >= 0]

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, separated by blanks (the file names no decoder)."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def lowered(text: str) -> str:
    """Normalised and lower-cased letter by letter: a sigma at the end of a word is no special case."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class Encoder:
    """Encodes texts; remembers the ids of words, and of whatever else stands between white space."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.marks = {s[:2] for s in vocabulary.special}

    def _chunks(self, text: str | None) -> list[str]:
        """What stands between white space, lower-cased; special tokens follow a blank, which no other chunk holds."""
        if not text:
            return []
        if any(m in text for m in self.marks) and self.special.search(text):
            special = self.vocabulary.special
            return [c for part in self.special.split(text) for c in ([" " + part] if part in special else self._chunks(part))]
        text = lowered(text)
        return list(filter(None, SPACE.split(text))) if any(s in text for s in SEPARATORS) else text.split()

    def _learn(self, chunks: Iterable[str]) -> None:
        """Find the ids of new chunks: their new words are looked up in the lexicon, and those unseen there are merged."""
        known, several, words = self.known, {}, []
        for c in chunks:
            if c.isascii() and c.isalpha():
                words.append(c)
            else:
                several[c] = PIECES.findall(c)
        new = list({w for pieces in several.values() for w in pieces if w not in known}.union(words))
        data = list(map(str.encode, new))
        ids = self.lexicon.get_all(data)
        unseen = [i for i, found in enumerate(ids) if found is None]
        for i, merged in zip(unseen, self.vocabulary.merge_all([data[i] for i in unseen]), strict=True):
            ids[i] = merged
        known.update(zip(new, ids, strict=True))
        for c, pieces in several.items():
            known[c] = b"".join([known[w] for w in pieces])

    def encode_parts(self, texts: Iterable[str | None]) -> Iterator[list[bytes]]:
        """Packed little-endian unsigned 32-bit ids of each whole text, in one list for every part of the texts."""
        part, size = [], 0
        for text in texts:
            part.append(self._chunks(text))
            size += len(text or "")
            if size >= PART:
                yield self._encode(part)
                part, size = [], 0
        if part:
            yield self._encode(part)

    def _encode(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((" " + s, struct.pack("<I", i)) for s, i in self.vocabulary.special.items())
        self._learn(set().union(*texts).difference(self.known))
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, chunks)) for chunks in texts]


@dataclass(frozen=True)
class Tokenizer:
    """What the tasks need: the vocabulary file's text and the compiled lexicon, both of bounded size."""

    shared: Broadcast

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.shared.value[0])

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.vocabulary, Lexicon(self.shared.value[1]))


def tokenizer(docs: DataFrame, vocabulary_file: str | Path, lexicon_words: int = LEXICON_WORDS) -> Tokenizer:
    """Count the words of all ``docs``, compile the most frequent ones, and share them with the tasks."""
    source = Path(vocabulary_file).read_text(encoding="utf-8")
    vocabulary = Vocabulary(source)
    frequent = [w for w in frequent_words(docs, lexicon_words) if PIECES.fullmatch(w)]
    words = dict(zip(frequent, vocabulary.merge_all([w.encode() for w in frequent]), strict=True))
    return Tokenizer(docs.sparkSession.sparkContext.broadcast((source, compile_lexicon(words))))


def encode(text: Column, tokens: Tokenizer) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers, the layout of training shards."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = tokens.encoder
        with memory_returned(encoder.known):
            for texts in batches:
                for ids in encoder.encode_parts(texts):  # so that a batch's ids are never held all at once
                    yield pd.Series(ids, dtype=object)

    return encoded(text)


def round_trip(text: Column, tokens: Tokenizer) -> Column:
    """``ids`` of a text as :func:`encode` gives them, and ``decoded``, the text that they stand for."""

    @F.pandas_udf("struct<ids:binary,decoded:string>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = tokens.encoder
        with memory_returned(encoder.known):
            for texts in batches:
                for ids in encoder.encode_parts(texts):
                    yield pd.DataFrame({"ids": ids, "decoded": [tokens.vocabulary.decode(x) for x in ids]}, dtype=object)

    return both(text)


def decode(packed: Column, tokens: Tokenizer) -> Column:
    """The text that packed token ids stand for; null gives the empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = tokens.vocabulary
        for ids in batches:
            yield pd.Series([vocabulary.decode(x or b"") for x in ids], dtype=object)

    return decoded(packed)
