"""Periodic runs against a direct search over all periods and places. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from fractions import Fraction

from phenoscope.llm import periodic_runs


def direct_runs(words: list) -> list[tuple[int, int, int]]:
    """For each period the longest stretches that keep it, but for those that a shorter period explains."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n):
        start = 0
        for end in range(period, n + 1):
            if end == n or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def drawn_words(rng: random.Random) -> list[str]:
    letters = "ab" if rng.random() < 0.5 else "abcdef"
    words: list[str] = []
    while len(words) < rng.randrange(5, 90):
        piece = rng.choices(letters, k=rng.randint(1, 7))
        words += piece * rng.choice([1, 1, 3, 4, 5, 9])
        if rng.random() < 0.3:
            words += words[-20:]
    return words


def test_runs_equal_a_direct_search():
    rng = random.Random(11)
    for _ in range(1500):
        words = drawn_words(rng)
        assert periodic_runs.runs(words) == direct_runs(words), words


def test_long_texts():
    rng = random.Random(12)
    phrase = [str(i) for i in range(7)]
    blocks = [w for _ in range(300) for w in ["a"] * rng.randint(200, 400) + ["b"]]
    start = time.monotonic()
    assert periodic_runs.runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert periodic_runs.runs(["x"] + phrase * 30_000) == [(1, 210_000, 7)]
    assert len(periodic_runs.runs(blocks)) >= 300
    assert time.monotonic() - start < 60


def test_summary_of_odd_rows(spark):
    looped = "go " + "one two x\t" * 5 + "end"
    texts = [None, "", " \n", "word", looped, looped, "a a a a a a b b b b b b b", "a b " * 3]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.run_summary(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        found = direct_runs(words)
        top = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + length for s, length, p in found)]
        r = got[i]
        assert r.n_runs == len(found)
        assert (r.start, r.length, r.period) == (top or (None, None, None))
        assert r.exponent_milli == (1000 * top[1] // top[2] if top else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
    assert periodic_runs.with_runs(df.where("doc_id = 4")).first().collapsed == "go one two x end"
