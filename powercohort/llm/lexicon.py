"""A word lexicon as a minimal acyclic transducer in one flat, memory-mapped buffer.

Words that end alike share states, so the automaton stays small.  Every edge
carries a number; the numbers on a word's path add up to the word's place in
alphabetical order, which selects its token ids.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Mapping

import numpy as np


def compile_lexicon(entries: Mapping[str, bytes]) -> bytes:
    """Compile ``word -> packed token ids`` into the buffer that :class:`Lexicon` maps."""
    words = sorted((w.encode(), ids) for w, ids in entries.items() if w)
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
        return registry[key]

    # The open path holds one [final, edges] pair per byte of the latest word; what the next word leaves is frozen.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(final, edges)))

    for word, _ in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(*path[0])

    below = np.zeros(len(states), np.uint32)  # words that end at or after a state; targets are frozen first
    first, labels, targets, skips = [0], bytearray(), [], []
    for k, (final, edges) in enumerate(states):
        passed = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skips.append(passed)
            passed += int(below[target])
        below[k] = passed
        first.append(len(targets))
    ends = np.cumsum([0, *(len(ids) for _, ids in words)])
    parts = [
        np.array([root, len(states), len(targets), len(words)], np.uint32), np.array([s[0] for s in states], np.uint32),
        np.array(first, np.uint32), np.array(targets, np.uint32), np.array(skips, np.uint32), ends.astype(np.uint32),
    ]
    return b"".join(p.tobytes() for p in parts) + bytes(labels) + b"".join(ids for _, ids in words)


def byte_matrix(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, padded with zeros to ``width``, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.zeros((len(words), width), np.uint8)
    rows[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return rows, lengths


class Lexicon:
    """Exact word lookups in a compiled buffer, mapped from an unnamed file so that its pages can be evicted.

    Many words are looked up together: all follow their first edge, then all their second one, and so on.
    """

    def __init__(self, buffer: bytes) -> None:
        with tempfile.TemporaryFile() as f:
            f.write(buffer)
            f.flush()
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, n_states, n_edges, n_words = np.frombuffer(self._map, np.uint32, 4).tolist()
        at, views = 16, []
        for size in (n_states, n_states + 1, n_edges, n_edges, n_words + 1):
            views.append(np.frombuffer(self._map, np.uint32, size, at))
            at += 4 * size
        self._final, first, self._targets, self._skips, self._ends = views
        labels = np.frombuffer(self._map, np.uint8, n_edges, at)
        # Edges stand by state and letter, so their keys are sorted.
        self._edges = np.repeat(np.arange(n_states), np.diff(first.astype(np.int64))) * 256 + labels
        self._ids, self.longest = at + n_edges, 0
        if n_words:
            self.longest = self._depth(n_states, first)

    def _depth(self, n_states: int, first: np.ndarray) -> int:
        """Length of the longest word: states come after all states that they lead to."""
        depth, targets = [0] * n_states, self._targets.tolist()
        for state, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            depth[state] = max((depth[t] + 1 for t in targets[i:j]), default=0)
        return depth[self._root]

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """The packed token ids of each word, or None where the lexicon doesn't hold it."""
        found: list[bytes | None] = [None] * len(words)
        short = [i for i, w in enumerate(words) if 0 < len(w) <= self.longest]
        if not short:
            return found
        letters, lengths = byte_matrix([words[i] for i in short], self.longest)
        alive, state, place = np.arange(len(short)), np.full(len(short), self._root, np.int64), np.zeros(len(short), np.int64)
        for k in range(self.longest + 1):
            ended = lengths[alive] == k
            for i, p in zip(alive[ended & (self._final[state] > 0)], place[ended & (self._final[state] > 0)], strict=True):
                found[short[i]] = self._map[self._ids + int(self._ends[p]) : self._ids + int(self._ends[p + 1])]
            alive, state, place = alive[~ended], state[~ended], place[~ended]
            if not len(alive):
                break
            keys = state * 256 + letters[alive, k]
            edge = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            known = self._edges[edge] == keys
            alive, edge = alive[known], edge[known]
            state, place = self._targets[edge].astype(np.int64), place[known] + self._skips[edge]
        return found
