"""Runs of words that repeat with a period, such as a stuck generator or a broken page template leaves.

A run is a stretch of words in which words a period apart are the same, at least REPEATS periods and
SHORTEST words long, and which no neighbouring word extends.

The words of a text are appended one by one to a suffix automaton. Its suffix links form a tree, in
which the path from the newest prefix to the root holds all suffixes. Each node knows where its strings
last ended. Link-cut trees keep nodes of equal last end in one piece, so a new word recolours few
pieces. A piece whose longest string has l words and ended p words earlier, with l >= p, is a square;
squares of one period that start at the same word make up a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import bounded_batches

REPEATS = 4
SHORTEST = 6
#: A run of REPEATS periods and SHORTEST words repeats at least one sequence of so many words.
GRAM = 5
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


class _LastEnds:
    """A suffix automaton of growing text whose states know where their strings last ended."""

    def __init__(self):
        # State 0 is none, state 1 the empty string.
        self.next: list[dict] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        # Link-cut trees over the suffix links: shallower and deeper child, parent, and the last end of a piece at its top.
        self.left, self.right, self.up, self.end = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last = 1

    def _new(self, following: dict, link: int, length: int) -> int:
        for column, value in (
            (self.next, following), (self.link, link), (self.length, length),
            (self.left, 0), (self.right, 0), (self.up, link), (self.end, -1),
        ):
            column.append(value)
        return len(self.link) - 1

    def _raise(self, x: int) -> None:
        """Make x the top of its piece."""
        left, right, up = self.left, self.right, self.up
        p = up[x]
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)
            p = up[x]

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:
            self.end[x] = self.end[p]  # x becomes the top
        up[x] = g
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p] = x

    def append(self, word: int, at: int) -> list[tuple[int, int]]:
        """Add the word at place ``at``; where the suffixes ended before, and the longest of each such end."""
        following, link, length = self.next, self.link, self.length
        p, new = self.last, self._new({}, 1, length[self.last] + 1)
        while p and word not in following[p]:
            following[p][word] = new
            p = link[p]
        if p:
            q = following[p][word]
            if length[q] != length[p] + 1:
                q = self._split(p, q, word)
            link[new] = self.up[new] = q
        self.last = new
        return self._recolour(new, at)

    def _split(self, p: int, q: int, word: int) -> int:
        """Give the strings of q that p leads to a state of their own, just above q."""
        following, link = self.next, self.link
        clone = self._new(dict(following[q]), link[q], self.length[p] + 1)
        self._raise(q)
        above = self.left[clone] = self.left[q]
        if above:
            self.up[above] = clone
        self.left[q], self.up[clone] = clone, q
        link[q] = clone
        while p and following[p].get(word) == q:
            following[p][word] = clone
            p = link[p]
        return clone

    def _recolour(self, x: int, at: int) -> list[tuple[int, int]]:
        """Join all states from x to the root into one piece that last ended at ``at``."""
        found, below = [], 0
        while x:
            self._raise(x)
            end = self.end[x]
            if end >= 0:
                found.append((end, self.length[x]))
            cut = self.right[x]
            if cut:
                self.end[cut] = end
            self.right[x] = below
            below, x = x, self.up[x]
        self.end[below] = at
        return found


def _stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Parts of a text (first word, end) that hold all of its runs, each run in one part.

    In a run of period q, from word q + GRAM on, every sequence of GRAM words also ends at most q words
    earlier, and these places are q or more. So a run lies in a stretch of places with such a repeat
    and as many words, and GRAM - 1 more, before it.
    """
    n = len(words) - GRAM + 1
    if n < 2:
        return []
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    gram = word[:n].copy()
    for k in range(1, GRAM):
        gram *= np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
        gram += word[k : k + n]
    order = np.argsort(gram, kind="stable")
    same = gram[order[1:]] == gram[order[:-1]]
    if not same.any():
        return []
    since = np.zeros(n + 2, np.int64)  # words since the last occurrence; 0 at both ends
    since[order[1:][same] + 1] = (order[1:] - order[:-1])[same]
    edges = np.flatnonzero(np.diff(since > 0))
    parts: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if since[a + 1 : b + 1].min() <= b - a:
            first, end = max(a - (b - a), 0), b + GRAM - 1
            while parts and parts[-1][1] > first:
                first = min(parts.pop()[0], first)
            parts.append((first, end))
    return parts


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period."""
    runs = []
    for first, end in _stretches(words):
        numbers: dict[bytes, int] = {}
        states, last = _LastEnds(), {}
        for i in range(end - first):
            word = numbers.setdefault(words[first + i], len(numbers))
            for before, longest in states.append(word, i):
                period = i - before
                if longest >= (REPEATS - 1) * period and longest + period >= SHORTEST:
                    last[i - longest - period + 1, period] = i
        runs += [(first + start, i - start + 1, period) for (start, period), i in last.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(texts: pd.Series) -> pd.DataFrame:
    kept, found = [], []
    for text in texts:
        words = (text or "").encode().split()
        runs = find_runs(words)
        if runs:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        kept.append(b" ".join(words).decode())
        found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
    return pd.DataFrame({"text": kept, "runs": found})


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all their columns in ``doc`` (a struct), their ``runs`` and their collapsed ``text``.

    Words are what blanks, tabs and line breaks separate; ``start`` is the number of a run's first word,
    from 0. The collapsed text holds each run's first period only, and its words are joined by one
    blank. Null and empty texts have no runs and an empty collapsed text; repeated rows stay.
    """
    bounded_batches(docs.sparkSession)
    out = F.pandas_udf(_collapse, f"struct<text: string, runs: {RUNS_TYPE}>")
    return (
        docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
        .withColumn("out", out("text"))
        .select("doc", "out.text", "out.runs")
    )
