"""Quantile groups (also on the chunked path for very large groups), approximate deciles,
the percentile scan and LOWESS curves, each against a direct statement of its rule."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from phenoscope.operators import quantiles, smoothing
from phenoscope.plans import percentiles, scans
from phenoscope.sources.tables import Study
from tests import brute
from tests.compare import assert_same, sql_text


def groups_frame(spark, values: dict[str, list[float]]):
    rows = [(g, i, float(v)) for g, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "g string, id long, x double")


CASES = {
    "ties": [1, 1, 1, 2, 2, 3, 3, 3, 3, 4, 5],
    "constant": [7.0] * 9,
    "one": [3.5],
    "two_decimals": [round(v, 2) for v in np.random.default_rng(1).normal(0, 1, 257)],
    "integers": list(np.random.default_rng(2).integers(0, 6, 120)),
    "tiny": list(np.random.default_rng(3).normal(0, 1e-9, 64)),
}


@pytest.mark.parametrize("q", [4, 10, 100])
def test_quantile_groups_follow_the_rule(spark, q):
    df = groups_frame(spark, CASES)
    got = quantiles.with_quantile_groups(df, ["g"], "x", q).toPandas()
    for g, vs in CASES.items():
        exp = brute.quantile_groups(np.array(vs, dtype=float), q)
        sub = got[got["g"] == g].sort_values("id")
        codes = [(-1 if pd.isna(c) else int(c)) for c in sub["grp"]]
        assert codes == list(exp), (g, q)


def test_chunked_path_for_large_groups_matches(spark, sf001, monkeypatch):
    # every score is treated as a group too large for one task
    monkeypatch.setattr(quantiles, "CHUNK_VALUES", 50)
    got = percentiles.score_quantile_groups(spark, sf001)
    assert_same(got, sf001, sql_text("score_quantile_groups"))


def test_approximate_deciles_are_within_the_rank_bound(spark, sf001):
    got = percentiles.approx_score_deciles(spark, sf001).toPandas()
    s = brute.scores(sf001)
    for name, grp in got.groupby("score_name"):
        x = np.sort(s[s["score_name"] == name]["prs"].to_numpy(float))
        n = len(x)
        grp = grp.sort_values("decile")
        assert list(grp["decile"]) == list(range(10))
        assert grp["lower"].iloc[0] == x[0] and grp["upper"].iloc[-1] == x[-1]
        for d, e in zip(range(1, 10), grp["lower"].iloc[1:]):
            ranks = np.flatnonzero(x == e)
            assert len(ranks) and np.min(np.abs(ranks - d / 10 * (n - 1))) <= 0.001 * n + 1
        assert grp["n"].sum() == n


def test_overlapping_groups_get_the_edges_and_sums_of_separate_ones(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        members = sorted(rng.choice(7, rng.integers(0, 6), replace=False).tolist())
        amounts = [None if rng.random() < 0.1 else float(rng.integers(0, 9)) for _ in members]
        rows.append((i % 2, float(rng.normal()) if i % 2 else float(rng.integers(0, 30)), members, amounts))
    rows.append((0, 3.0, [9], [1.0]))
    df = spark.createDataFrame(rows, "s int, x double, members array<int>, amounts array<double>")
    each = df.selectExpr("s", "x", "inline(arrays_zip(members, amounts)) AS (member, amount)")
    keys, counts = ["s", "member"], [4, 10, 100]
    only_edges = quantiles.member_ranks(df, "s", "x", counts)
    ranks = quantiles.member_ranks(df, "s", "x", counts, amounts=True)
    for q in counts:
        direct = quantiles.quantile_edges(each, keys, "x", q)
        expected = {(r.s, r.member): (r.edges, r.n) for r in direct.collect()}
        for found in (only_edges, ranks):
            got = {(r.s, r.member): (r.edges, r.n) for r in quantiles.edges_of_ranks(found, keys, "x", q).collect()}
            assert got == expected
        sums = []
        for frame, how in ((ranks, "sum(_c) n, sum(_total) t, sum(_known) k"), (each, "count(1) n, sum(amount) t, count(amount) k")):
            coded = quantiles.with_codes(frame, direct, keys, "x", q, "grp")
            coded.createOrReplaceTempView("coded")
            sums.append({tuple(r[:3]): (r.n, r.t or 0.0, r.k) for r in spark.sql(f"SELECT s, member, grp, {how} FROM coded GROUP BY ALL").collect()})
        assert sums[0] == sums[1]


def test_groups_beside_others_equal_listed_ones(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(2000):
        members = sorted(3 * rng.choice(5, rng.integers(0, 5), replace=False))
        amounts = [None if rng.random() < 0.1 else float(rng.integers(0, 9)) for _ in members]
        rows.append((i % 2, float(rng.integers(0, 700)), [int(m) for m in members], amounts, i % 3))
    short = spark.createDataFrame(rows, "s int, x double, members array<int>, amounts array<double>, beside int")
    listed = short.selectExpr(
        "s", "x", "IF(beside = 0, members, concat(members, transform(members, m -> m + beside))) AS members", "IF(beside = 0, amounts, concat(amounts, amounts)) AS amounts"
    )
    found = [sorted(map(tuple, quantiles.member_ranks(df, "s", "x", [4, 10], amounts=True).groupBy("s", "member", "x", "n").agg({"_c": "sum", "_total": "sum", "_known": "sum"}).collect())) for df in (short, listed)]
    assert found[0] == found[1] and {r[1] % 3 for r in found[0]} == {0, 1, 2}


def test_ranking_hands_no_null_arrays_to_python(spark, monkeypatch):
    df = spark.createDataFrame([(i % 3, float(i % 400), [0, i % 5 + 1]) for i in range(3000)], "s int, x double, members array<int>")
    rows, nulls = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    ranks_of_parts = quantiles._ranks_of_parts

    def counted(*args):
        ranks = ranks_of_parts(*args)

        def watched(batches):
            for batch in batches:
                rows.add(batch.num_rows)
                nulls.add(sum(batch.column(c).null_count for c in ("members", "starts", "sizes")))
                yield batch

        return lambda batches: ranks(watched(batches))

    monkeypatch.setattr(quantiles, "_ranks_of_parts", counted)
    found = quantiles.edges_of_ranks(quantiles.member_ranks(df, "s", "x", [10]), ["s", "member"], "x", 10).collect()
    assert len(found) == 18 and rows.value > 3000 and nulls.value == 0


def test_percentile_scan_matches_brute_force(spark, sf0001):
    inputs = scans.ScanInputs.from_study(Study(spark, sf0001))
    got = percentiles.percentile_rows(inputs).toPandas()
    ppl, sc, vals = brute.people(sf0001), brute.scores(sf0001), brute.values(sf0001)
    exp = []
    for s, sspec in brute.score_specs(sf0001).items():
        srows = sc[sc["score_name"] == s].merge(ppl, on="participant_id", how="left")
        for t in brute.valid_targets(sf0001).itertuples():
            v = vals[(vals["class_file"] == t.class_file) & (vals["variable"] == t.target_code)]
            rows = srows.merge(v[["participant_id", "value"]], on="participant_id")
            for spec in (sspec, t.spec):
                if spec is not None:
                    rows = rows[rows["sex"] == spec]
            if t.spec == "male":
                cols = {"PRS_male": rows[rows["sex"] == "male"]}
            elif t.spec == "female":
                cols = {"PRS_female": rows[rows["sex"] == "female"]}
            else:
                cols = {"PRS_agg": rows, "PRS_female": rows[rows["sex"] == "female"], "PRS_male": rows[rows["sex"] == "male"]}
            for c, r in cols.items():
                if r.empty:
                    continue
                g = brute.quantile_groups(r["prs"].to_numpy(float), 100)
                if (g < 0).any():
                    continue
                r = r.assign(p=g)
                for p, part in r.groupby("p"):
                    val = part["value"]
                    value = val.fillna(0).sum() / len(part) if t.kind == "binary" else val.mean()
                    exp.append((s, c, t.target_code, int(p), value, t.spec or "both", len(part)))
    got_rows = sorted(
        (r.prs_name, r.prs_column, r.target_code, r.percentile, r.value, r.sex, r.n) for r in got.itertuples()
    )
    exp = sorted(exp, key=lambda r: r[:4])
    assert len(got_rows) == len(exp)
    for a, b in zip(got_rows, exp):
        assert a[:4] == b[:4] and a[5:] == b[5:]
        assert (pd.isna(a[4]) and pd.isna(b[4])) or math.isclose(a[4], b[4], rel_tol=1e-9, abs_tol=1e-12)


def test_percentile_grid_ranks_once_for_all_group_counts(spark, sf0001):
    got = percentiles.percentile_scan_grid(spark, sf0001).toPandas()
    keys = ["prs_name", "prs_column", "target_code"]
    sizes = got.groupby([*keys, "n_groups"])["n"].sum().unstack()
    assert list(sizes.columns) == [4, 10, 100] and (sizes.nunique(axis=1) == 1).all()
    inputs = scans.ScanInputs.from_study(Study(spark, sf0001))
    for q, named in ((4, "Quartile"), (10, "Decile")):
        alone = percentiles.percentile_rows(inputs, q).toPandas().set_index([*keys, "percentile"]).sort_index()
        of_grid = got[got["n_groups"] == q].set_index([*keys, "percentile"]).sort_index()
        pd.testing.assert_frame_equal(of_grid[alone.columns], alone, rtol=1e-12)
        full = of_grid.groupby(["prs_name", "target_code"]).filter(lambda g, q=q: g.index.get_level_values("percentile").max() == q - 1)
        assert len(full) and set(full["xlabel"]) == {named}


def test_lowess_reproduces_a_line_and_resists_an_outlier(spark):
    x = np.arange(20, dtype=float)
    y = 0.5 * x + 1
    assert np.allclose(smoothing.lowess(x, y, 0.3), y)
    wiggle = 0.01 * np.sin(np.arange(20) * 1.7)
    y2 = y + wiggle
    y2[10] += 50
    fit = smoothing.lowess(x, y2, 0.3)
    assert abs(fit[3] - y[3]) < 0.05 and abs(fit[10] - y[10]) < 0.1
    assert np.isnan(smoothing.lowess(x[:6], y[:6], 0.3)).all()
    df = spark.createDataFrame([("a", float(i), float(v)) for i, v in zip(x, y2)], "grp string, x double, y double")
    got = smoothing.lowess_frame(df, ["grp"], "x", "y", "s", 0.3).toPandas().sort_values("x")
    assert np.allclose(got["s"].to_numpy(), fit)


def test_prevalence_curve_has_points_per_sex_group(spark, sf001):
    got = percentiles.prevalence_curve(spark, sf001).toPandas()
    assert set(got["grp"]) <= {"All", "Male", "Female"} and len(got) > 0
    assert not got.duplicated(["grp", "percentile"]).any()


def test_scores_are_cleaned_once_for_their_groups(spark, monkeypatch):
    rows = [("a", i, float(i % 7), "a.tsv", "2024-01-01") for i in range(40)]  # made up
    scores = spark.createDataFrame(rows, "score_name string, participant_id long, prs double, source_file string, loaded_at string")
    cleaned = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            cleaned.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(percentiles, "scored", lambda df: df.select("score_name", "participant_id", "prs").mapInArrow(counted, "score_name string, participant_id long, prs double"))
    got = percentiles.quantile_groups_of_scores(scores, 4).toPandas()
    assert cleaned.value == 40
    exp = brute.quantile_groups(np.array([r[2] for r in rows]), 4)
    assert list(got.sort_values("participant_id")["grp"]) == list(exp)
