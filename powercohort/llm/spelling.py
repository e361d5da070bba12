"""Spelling variants: words of a corpus that differ by one letter, each led back to its most frequent form.

The vocabulary is compiled into minimal acyclic acceptors.  Composing an acceptor with a transducer that makes exactly one
edit, and with the acceptor again, accepts the pairs of words that are one edit apart.

Each pair shares what stands before its edit and what stands after it.  So the vocabulary is dealt out by shared
beginnings and endings: the words of a share leave the same initial state, and the edit lies in the short part between.
Shares that are too large are cut by halving that part, down to one position, where the alphabet bounds them.
Every pair therefore meets in exactly one share, and no share grows with the vocabulary.

Words are compared by code point and may be of any length.  Null words are left out, repeated rows add up, and other
columns don't matter.  No words give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import stored

LETTERS = "[a-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as the word that it replaces.
DOMINANCE = 2
#: Words that may leave one initial state before its share is cut.
SHARE = 10_000
#: Rows that one task compiles at a time.
ROWS_PER_ACCEPTOR = 40_000


def runs(docs: DataFrame) -> DataFrame:
    """Every run of letters of every text as ``word``, with the row's ``doc_id``; only A to Z are lower-cased."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """Distinct values of ``word`` of at least five code points that occur at least three times, with their count ``n``."""
    return words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


class Acceptor:
    """A minimal acyclic acceptor with many initial states; words that end alike share states.

    ``arcs[q]`` leads from a letter to the next state and to the number of words before it in alphabetical order.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if (q := self.known.get(key)) is None:
            q = self.known[key] = len(self.arcs)
            before, placed = int(final), {}
            for letter, target in arcs:
                placed[letter] = target, before
                before += self.size[target]
            self.arcs.append(placed)
            self.final.append(final)
            self.size.append(before)
        return q

    def add(self, words: list[str]) -> int:
        """The initial state that accepts ``words``, which are sorted and distinct."""
        path: list[tuple[bool, list]] = [(words[0] == "", [])]
        last = ""
        for word in [*words, None]:
            shared = 0
            if word is not None:
                while shared < len(last) and last[shared] == word[shared]:
                    shared += 1
            while len(path) > shared + 1:  # what the next word leaves is complete
                closed = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], closed))
            if word is not None:
                path += [(k == len(word), []) for k in range(shared + 1, len(word) + 1)]
                last = word
        return self._state(*path[0])

    def one_edit_apart(self, initial: int, width: int) -> list[tuple[int, int]]:
        """Places, in alphabetical order, of the word pairs accepted by this acceptor, one edit, and this acceptor again.

        The edit comes within the first ``width`` letters.  Both sides read the same letters up to it, as far as they can,
        so each pair is accepted once; after it they must read the same rest.
        """
        found: list[tuple[int, int]] = []
        before_edit = [(initial, 0, 1)]
        while before_edit:
            q, at, depth = before_edit.pop()
            arcs = list(self.arcs[q].items())
            after_edit = []
            for k, (letter, (r, skip)) in enumerate(arcs):
                if depth < width:
                    before_edit.append((r, at + skip, depth + 1))
                for _, (s, other) in arcs[k + 1 :]:  # replace the letter by another one
                    after_edit.append((r, at + skip, s, at + other))
                if self.final[q] and self.final[r]:  # insert the letter, at the end
                    found.append((at, at + skip))
                following = self.arcs[r]
                for next_letter, (s, other) in arcs:  # insert the letter, before another one
                    if next_letter != letter and next_letter in following:
                        t, further = following[next_letter]
                        after_edit.append((s, at + other, t, at + skip + further))
            self._same_rest(after_edit, found)
        return found

    def _same_rest(self, waiting: list[tuple[int, int, int, int]], found: list[tuple[int, int]]) -> None:
        while waiting:
            r, at, s, other = waiting.pop()
            if r == s:
                found.extend(zip(range(at, at + self.size[r]), range(other, other + self.size[r]), strict=True))
                continue
            if self.final[r] and self.final[s]:
                found.append((at, other))
            following = self.arcs[s]
            for letter, (t, skip) in self.arcs[r].items():
                if letter in following:
                    u, further = following[letter]
                    waiting.append((t, at + skip, u, other + further))


def _shares(words: DataFrame) -> DataFrame:
    """Each word in all shares where it can meet a near word.

    In a share the shorter word of a pair has ``m`` code points, and from ``a`` to ``b`` - 1 of them come before the edit.
    """
    m = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    part = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    halves = F.array(part(F.lit(0), F.floor(F.col("m") / 2)), part(F.floor(F.col("m") / 2), F.col("m") + 1))
    rows = words.select("word", "n", m).where("m >= 0").withColumn("part", F.explode(halves)).where("part.a < part.b")
    rows = _keyed(rows.select("word", "n", "m", "part.*"))
    ready = []
    while True:
        rows = stored(rows, "spelling-shares")
        sizes = rows.groupBy("share").agg(F.count("*").alias("words"), F.first(F.col("b") - F.col("a")).alias("width"))
        large = stored(sizes.where((F.col("words") > SHARE) & (F.col("width") > 1)).select("share"), "spelling-large")
        if large.isEmpty():
            break
        ready.append(rows.join(large, "share", "left_anti"))
        middle = F.floor((F.col("a") + F.col("b")) / 2)
        halves = F.array(part(F.col("a"), middle), part(middle, F.col("b")))
        cut = rows.join(large, "share", "left_semi").withColumn("part", F.explode(halves))
        rows = _keyed(cut.select("word", "n", "m", "part.*"))
    for other in ready:
        rows = rows.unionByName(other)
    return rows


def _keyed(rows: DataFrame) -> DataFrame:
    """Add ``share``, a hash of the letters around the edit: ``a`` before it and ``m`` - ``b`` after it."""
    ending = F.when(F.col("b") < F.col("m"), F.expr("right(word, m - b)")).otherwise("")
    return rows.withColumn("share", F.xxhash64("m", "a", "b", F.expr("left(word, a)"), ending))


def _near_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word with near words here: their number, and the most frequent of them (ties: first in code-point order)."""
    groups: dict[tuple, list[tuple[str, int]]] = {}
    for i, (word, m, a, b) in enumerate(zip(rows.word, rows.m, rows.a, rows.b, strict=True)):
        end = len(word) - max(m - b, 0)
        groups.setdefault((m, a, b, word[:a], word[end:]), []).append((word[a:end], i))
    acceptor, left, right = Acceptor(), [], []
    for (_, a, b, _, _), members in groups.items():
        if len(members) > 1:
            members.sort()
            initial = acceptor.add([middle for middle, _ in members])
            for x, y in acceptor.one_edit_apart(initial, b - a):
                left.append(members[x][1])
                right.append(members[y][1])
    x, y = np.array(left + right, int), np.array(right + left, int)
    longer = rows.word.str.len().to_numpy() > rows.m.to_numpy()
    kept = ~(longer[x] & longer[y])  # two longer words meet in the shares of their own length
    x, y = x[kept], y[kept]
    pairs = pd.DataFrame({"word": rows.word.to_numpy()[x], "near": rows.word.to_numpy()[y], "near_n": rows.n.to_numpy()[y]})
    pairs = pairs.sort_values(["near_n", "near"], ascending=[False, True])
    return pairs.groupby("word", sort=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first")).reset_index()


def variants(words: DataFrame) -> DataFrame:
    """One row per word of a vocabulary (``word``, ``n``), with the form that its spelling stands for.

    ``n_near`` words are one inserted, deleted or replaced code point away.  ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is at least twice as frequent, with its count ``form_n``; else both are
    null.  ``root`` is the last word that the forms lead to, which is the word itself if it has none.
    """
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "spelling-words")
    rows = _shares(words)
    buckets = -(-rows.count() // ROWS_PER_ACCEPTOR) or 1
    near = rows.withColumn("bucket", F.pmod("share", F.lit(buckets))).groupBy("bucket").applyInPandas(
        _near_in_bucket, "word string, n_near long, near string, near_n long"
    )
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    dominant = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word", F.when(dominant, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one; every pass doubles the steps taken.

    Counts at least double from form to form, so the passes needed grow with the logarithm of a logarithm.
    """
    while True:
        steps = stored(steps, "spelling-roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left")
        if longer.where("further IS NOT NULL").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
