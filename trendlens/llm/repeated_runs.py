"""Periodic runs: stretches of a text that say the same words over and over."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run says its first words at least this many times and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Words of neighbouring texts that are searched together.
WORDS_AT_ONCE = 1 << 20

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def suffix_automaton(codes: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of every state, and the state of each prefix.

    State 0 is the empty string; its link is -1.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for code in codes:
        new, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        while at >= 0 and code not in follow[at]:
            follow[at][code] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            known = follow[at][code]
            if length[known] == length[at] + 1:
                link.append(known)
            else:
                copy = len(follow)
                follow.append(follow[known].copy())
                length.append(length[at] + 1)
                link += [copy, link[known]]
                link[known] = copy
                while at >= 0 and follow[at].get(code) == known:
                    follow[at][code] = copy
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, length, prefixes


class LastEnds:
    """Where the words of each automaton state last ended, as a link-cut tree over the suffix links.

    States that last ended at the same place form a path. Each path is a splay
    tree ordered by depth, and its root holds the place.
    """

    def __init__(self, link: list[int]):
        self.up, self.end = list(link), [-1] * len(link)
        self.above, self.below = [-1] * len(link), [-1] * len(link)

    def _heads_path(self, x: int) -> bool:
        p = self.up[x]
        return p < 0 or (self.above[p] != x and self.below[p] != x)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        p = up[x]
        over = up[p]
        if over >= 0:
            if above[over] == p:
                above[over] = x
            elif below[over] == p:
                below[over] = x
        if above[p] == x:
            moved = above[p] = below[x]
            below[x] = p
        else:
            moved = below[p] = above[x]
            above[x] = p
        if moved >= 0:
            up[moved] = p
        up[x], up[p] = over, x
        self.end[x] = self.end[p]

    def _splay(self, x: int) -> None:
        while not self._heads_path(x):
            p = self.up[x]
            if not self._heads_path(p):
                straight = (self.above[p] == x) == (self.above[self.up[p]] == p)
                self._rotate(p if straight else x)
            self._rotate(x)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolour the path from ``state`` to the root with ``end``.

        Returns, for each old colour on it, the deepest state and the colour.
        """
        found, deeper = [], -1
        while state >= 0:
            self._splay(state)
            before, cut = self.end[state], self.below[state]
            if before >= 0:
                found.append((state, before))
            if cut >= 0:
                self.end[cut] = before
            self.below[state] = deeper
            state, deeper = self.up[state], state
        self.end[deeper] = end
        return found


def runs_of(codes: Sequence[int], repeats: int = MIN_REPEATS, words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a longest stretch of codes that equal those one period on, for
    its smallest period, with at least ``repeats`` periods and ``words``
    codes. Each appended code recolours the suffixes it ends. Suffixes that
    last ended ``period`` codes ago and are no shorter than that form a
    square; the longest of them gives the start of the run, the last code
    that still finds it gives its end.
    """
    link, length, prefixes = suffix_automaton(codes)
    ends = LastEnds(link)
    last: dict[tuple[int, int], int] = {}
    for at, state in enumerate(prefixes):
        for deepest, before in ends.access(state, at):
            period, shared = at - before, length[deepest]
            if shared + period >= max(words, repeats * period):
                last[before - shared + 1, period] = at
    return [(start, at + 1 - start, period) for (start, period), at in sorted(last.items())]


def repetitive_stretches(codes: np.ndarray, texts: np.ndarray, repeats: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of all stretches that may hold a run.

    Every word of a run occurs in it at least ``repeats`` times. So a word that
    is rarer in its stretch lies in no run and splits the stretch, until no
    stretch has such a word. ``texts`` numbers the text of each word.
    """
    places, stretch = np.arange(len(codes)), texts
    while len(places):
        _, same, counts = np.unique(stretch * (codes.max() + 1) + codes[places], return_inverse=True, return_counts=True)
        kept = counts[same] >= repeats
        places, old = places[kept], stretch[kept]
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(old) != 0)) + 1
        bounds = np.concatenate(([0], breaks, [len(places)])) if len(places) else np.zeros(1, np.int64)
        sizes = np.diff(bounds)
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        long_enough = sizes[stretch] >= words if len(sizes) else np.zeros(0, bool)
        if kept.all() and long_enough.all():
            return places[bounds[:-1]], sizes
        places, stretch = places[long_enough], stretch[long_enough]
    return places, places


def _searched(texts: list[list[bytes]], repeats: int, words: int) -> list[tuple[list[tuple], str]]:
    """Runs and collapsed text of each list of words."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for text in texts for word in text], np.int64)
    first = np.cumsum([0] + [len(text) for text in texts])
    runs: list[list[tuple]] = [[] for _ in texts]
    for place, size in zip(*repetitive_stretches(codes, np.repeat(np.arange(len(texts)), np.diff(first)), repeats, words)):
        text = int(np.searchsorted(first, place, "right")) - 1
        offset = int(place - first[text])
        found = runs_of(codes[place : place + size].tolist(), repeats, words)
        runs[text] += [(offset + start, length, period) for start, length, period in found]
    for text, found in enumerate(runs):
        if found:
            repeated = np.zeros(len(texts[text]), bool)
            for start, length, period in found:
                repeated[start + period : start + length] = True
            texts[text] = [word for word, again in zip(texts[text], repeated) if not again]
    return [(found, b" ".join(text).decode()) for found, text in zip(runs, texts)]


def find_runs(text: Column, repeats: int = MIN_REPEATS, words: int = MIN_WORDS) -> Column:
    """``runs``: every run of the text's words; ``collapsed``: its words without the repeats.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return, and runs are numbered in words from 0. A word goes if any
    run holds it after that run's first period; the rest is joined by single
    spaces. A null, empty or blank text has no runs and collapses to "".
    """

    def found(texts: pa.Array) -> pa.Array:
        rows: list[tuple[list[tuple], str]] = []
        held, size = [], 0
        for text in texts.cast(pa.binary()):
            held.append((text.as_py() or b"").split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                rows += _searched(held, repeats, words)
                held, size = [], 0
        rows += _searched(held, repeats, words)
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        lists = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in rows]
        columns = [pa.array(lists, pa.list_(run)), pa.array([collapsed for _, collapsed in rows], pa.string())]
        return pa.StructArray.from_arrays(columns, names=["runs", "collapsed"])

    return F.arrow_udf(found, FOUND)(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, its most repetitive run and digests of all runs and of the collapsed text.

    The run with most periods leads; of equal ones the first, then the one
    with the smallest period. A document without runs has nulls there.
    """
    found = docs.select("doc_id", find_runs(docs.text).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    most = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.run.start",
        "most.run.length",
        "most.run.period",
        F.floor(1000 * F.col("most.run.length") / F.col("most.run.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
