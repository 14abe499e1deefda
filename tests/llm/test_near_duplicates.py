"""Near-duplicate groups against all pairs compared directly; the texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from phenoscope.llm.components import connected_components
from phenoscope.llm.near_duplicates import LEAST_ALIKE, _signatures, _signed, _similar_signatures, agreement, keep_one_of_each, with_groups


def _set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "Two words", "two  WORDS"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for changes in (0, 0, 1, 2, 3, 4, 5, 6):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets, group = [_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in with_groups(spark.createDataFrame(rows, "doc_id long, text string, band string")).collect()}
    assert {i: (got[i].component_id, got[i].n_shingles, got[i].kept) for i in got} == {i: (g, len(sets[i]), g == i) for i, g in enumerate(group)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(2, texts[2]), (3, texts[2]), (3, texts[3]), (None, None)]
    got = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(r.text or "" for r in got.collect()) == ["", *texts]


def test_no_documents(spark):
    assert with_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_show_the_shared_bands():
    words = [f"w{i}" for i in range(400)]
    found = [_signed([" ".join(w)]) for w in (words, words[:380] + ["other"] * 20, words[::-1])]
    one, near, far = (_signatures(pa.array(f["signature"], pa.binary())) for f in found)
    same, bands = agreement(one, near)
    assert same[0] > LEAST_ALIKE
    assert bands[0].tolist() == (found[0]["bands"][0] == found[1]["bands"][0]).tolist()
    same, bands = agreement(one, far)
    assert same[0] < LEAST_ALIKE and not bands.any()


def test_no_similar_pair_of_short_texts_is_left_out():
    # seven words and one more: three of four shingles are common
    texts = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(20_000)]
    short, long = (_signed(t) for t in ([t.rsplit(" ", 1)[0] for t in texts], texts))
    columns = {"a": pa.array(range(len(texts))), "b": pa.array(range(len(texts)))}
    columns |= {k: pa.array(f[c], pa.binary()) for k, f, c in (("sa", short, "signature"), ("sb", long, "signature"), ("fa", short, "few"), ("fb", long, "few"))}
    batch = pa.RecordBatch.from_pydict(columns)
    same, _ = agreement(_signatures(batch.column("sa")), _signatures(batch.column("sb")))
    assert (same < LEAST_ALIKE).any()  # equal minima alone would lose some
    assert sum(b.num_rows for b in _similar_signatures(iter([batch]))) == len(texts)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(1, 20)]
    edges = spark.createDataFrame([*chain, (30, 31), (32, 30), (31, 30), (40, 40)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {30: 30, 31: 30, 32: 30}
