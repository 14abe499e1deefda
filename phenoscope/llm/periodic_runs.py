"""Periodic runs of words in texts, found as maximal pairs, and texts collapsed to one copy of each period.

A run is a stretch in which every word equals the one ``period`` words before it. Its beginning and the same
place one period later start with equal words for as long as the run goes on, and the words to the left of the
two places differ: they are a maximal pair. So runs need no extension: they are the maximal pairs
whose distance is short against their common words.

Suffixes of a text are sorted, and the intervals of suffixes with a common beginning are joined bottom-up. Each
interval lists its places in text order, each in the class of its left word. Only neighbours in the list can be
one period apart, so joining two lists compares each place of the shorter one with two others.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoscope.llm.text_columns import with_text_columns

LEAST_WORDS = 6
LEAST_PERIODS = 4
COMMON = 5  # words that the two places of a run share at least: six less a period of one
FIRST = 4  # places whose first words, this many, occur once are not looked at again; a power of two below COMMON
FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def sorted_repeats(words: np.ndarray) -> np.ndarray:
    """Places whose first words occur more than once, in the order of the text from there on.

    Ranks by the first 1, 2, 4, ... words, refined among places still tied; the end of the text sorts first.
    """
    n = len(words)
    _, at, counts = np.unique(words, return_inverse=True, return_counts=True)
    rank = np.zeros(n + 1, np.int64)
    rank[:n] = (np.cumsum(counts) - counts)[at] + 1
    tied, width, repeated = np.flatnonzero(counts[at] > 1), 1, None
    while True:
        if width == FIRST:
            repeated = tied
        if not len(tied):
            break
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)]
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        before = rank[tied]
        starts = np.r_[True, key[1:] != key[:-1]]
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(starts, at, 0))
        former = np.maximum.accumulate(np.where(np.r_[True, before[1:] != before[:-1]], at, 0))
        rank[tied] = before + group - former
        tied = tied[~(starts & np.r_[starts[1:], True])]
        width *= 2
    return tied if repeated is None else repeated[np.argsort(rank[repeated])]


def common_words(words: list[int], order: list[int]) -> list[int]:
    """How many words each place of ``order`` shares with the one before it; exact from COMMON on."""
    n, shared = len(words), [0] * len(order)
    number = {place: k for k, place in enumerate(order)}
    length, last = 0, -1
    for i in sorted(order):
        length = length - 1 if length > FIRST and i == last + 1 else 0
        k, last = number[i], i
        if k == 0:
            length = 0
            continue
        j = order[k - 1]
        longest = n - max(i, j)
        while length < longest and words[i + length] == words[j + length]:
            length += 1
        shared[k] = length
    return shared


class _Pairs:
    """Runs found so far: the shortest distance for each stretch, as multiples of a period are pairs too."""

    def __init__(self, left: list[int]):
        self.left = left
        self.found: dict[tuple[int, int], int] = {}

    def _note(self, i: int, j: int, common: int) -> None:
        period = j - i
        if common >= (LEAST_PERIODS - 1) * period and common + period >= LEAST_WORDS and self.left[i] != self.left[j]:
            stretch = (i, j + common)
            self.found[stretch] = min(period, self.found.get(stretch, period))

    def join(self, a: list[int], b: list[int], common: int) -> list[int]:
        """The places of two intervals that share exactly ``common`` words, in text order."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for place in small:
            k = bisect(large, place)
            if k:
                self._note(large[k - 1], place, common)
            if k < len(large):
                self._note(place, large[k], common)
        if len(small) * 64 < len(large):
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large


def runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    A run has at least LEAST_WORDS words and LEAST_PERIODS periods, and no neighbouring word continues it.
    """
    if len(words) < LEAST_WORDS:
        return []
    known: dict = {}
    ids = [known.setdefault(w, len(known)) for w in words]
    order = sorted_repeats(np.array(ids)).tolist()
    if not order:
        return []
    pairs = _Pairs([-1, *ids])
    open_: list[tuple[int, list[int]]] = []  # intervals that wait for what comes after them
    current = [order[0]]
    for place, common in zip([*order[1:], None], [*common_words(ids, order)[1:], 0]):
        while open_ and open_[-1][0] >= common:
            length, earlier = open_.pop()
            current = pairs.join(earlier, current, length)
        if common >= COMMON:
            open_.append((common, current))
        current = [place]
    return sorted((start, end - start, period) for (start, end), period in pairs.found.items())


def collapse(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run its first period stays."""
    dropped = bytearray(len(words))
    for start, length, period in found:
        dropped[start + period : start + length] = b"\1" * (length - period)
    return [w for w, gone in zip(words, dropped) if not gone] if found else words


def _computed(texts: list[str]) -> dict[str, list]:
    out: dict[str, list] = {"n_words": [], "runs": [], "collapsed": []}
    for text in texts:
        words = text.encode().split()
        found = runs(words)
        out["n_words"].append(len(words))
        out["runs"].append([dict(zip(("start", "length", "period"), r)) for r in found])
        out["collapsed"].append(b" ".join(collapse(words, found)).decode())
    return out


def with_runs(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with n_words, runs and collapsed, the text with each run cut to its first period.

    Words are what ASCII white space separates; ``collapsed`` joins them by single spaces. A null, empty or blank
    text has no words, no runs and an empty ``collapsed``. Every row stays; columns of ``df`` with the new names
    are replaced.
    """
    return with_text_columns(df, text_col, FIELDS, _computed)


def strongest(found: Column) -> Column:
    """The run with most periods, the first of several; null without runs. Ratios are compared as whole products."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(found, F.get(found, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    rows = with_runs(docs.select("doc_id", "text")).withColumn("top", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
