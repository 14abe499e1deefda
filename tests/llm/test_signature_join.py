"""Groups by signature trees against a comparison of all pairs. All texts are drawn for the tests."""

from __future__ import annotations

import random

import numpy as np

from phenoscope.llm import signature_join
from phenoscope.llm.near_duplicates import shingles


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randint(0, 2)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 2)
    return words


def made_texts(rng: random.Random) -> list[str | None]:
    passage = [f"common{i}" for i in range(40)]  # in a third of all texts
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "a b c", "a  b c", "a b c d"]
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 9, 30, 150, 400]))]
        if rng.random() < 0.4:
            base += passage
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 5])):
            texts.append(" ".join(edited(rng, base, rng.randint(0, 1 + len(base) // 40))))
    long = [f"l{i}" for i in range(2300)]  # long and short bitmaps meet
    texts += [" ".join(long[:n]) for n in (1700, 1900, 2040, 2055, 2300)]
    base = [f"h{i}" for i in range(300)]
    return texts + [" ".join(edited(rng, base, rng.randint(1, 9))) for _ in range(150)]


def groups_of_all_pairs(texts: list[str | None]) -> list[int]:
    sets = [set(shingles(t or "").tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if a and b and group[i] != group[j] and 100 * common >= 80 * (len(a) + len(b) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "BLOCK", 16)
    rng = random.Random(21)
    texts = made_texts(rng)
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: r for r in signature_join.with_links(df.repartition(5)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == groups_of_all_pairs(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t or "")) for t in texts]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, other), (2, long), (3, other), (None, long), (None, None), (4, None)]
    got = signature_join.with_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]
    assert signature_join.with_links(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_leave_out_no_pair_that_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = []
    for _ in range(120):
        own = rng.integers(0, 2**63, rng.integers(0, 60), dtype=np.uint64)
        sets.append(np.unique(np.concatenate([rng.choice(base, rng.integers(250, 400), replace=False), own])))
    sets.sort(key=len)
    size, at = np.array([len(s) for s in sets]), np.arange(len(sets))
    bits = np.stack([signature_join.bitmap(s).view(np.uint64) for s in sets])
    trees = signature_join.Trees(np.zeros(len(sets), int), size, at, np.zeros(len(sets), int), bits)
    zero = np.zeros(1, int)
    found = [(int(a), int(b)) for u, v in trees.pairs(zero, zero) for a, b in zip(np.minimum(u, v), np.maximum(u, v))]
    links = set()
    for i in at:
        for j in at[:i]:
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 80 * (size[i] + size[j] - common):
                links.add((int(j), int(i)))
    assert links and links <= set(found) and len(found) == len(set(found)) < len(sets) * (len(sets) - 1) / 2
