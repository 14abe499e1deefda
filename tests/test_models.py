"""Association scans checked against a brute-force pandas/NumPy statement, one model at a time."""

from __future__ import annotations

import math

import numpy as np
import pytest

from phenoscope.plans import scans
from phenoscope.sources.tables import Study
from tests import brute


@pytest.fixture(scope="module")
def expected(sf0001):
    return brute.model_rows(sf0001)


def test_model_rows(spark, sf0001, expected):
    got = scans.association_model_rows(spark, sf0001).toPandas()
    keys = {k for k in expected if len(expected[k][0])}
    assert set(map(tuple, got[["prs_name", "target_code"]].drop_duplicates().to_numpy())) == keys
    for (s, t), (rows, n, _) in expected.items():
        g = got[(got["prs_name"] == s) & (got["target_code"] == t)].sort_values("participant_id")
        r = rows.sort_values("participant_id")
        assert list(g["participant_id"]) == list(r["participant_id"]), (s, t)
        assert list(g["grp"]) == list(r["grp"]), (s, t)
        assert list(g["contrast"]) == list(r["contrast"]), (s, t)
        assert (g["n"] == n).all(), (s, t)


def test_linear_scan(spark, sf0001, expected):
    got = scans.association_scan_linear(spark, sf0001).toPandas().set_index(["prs_name", "target_code"])
    fitted = 0
    for key, (rows, n, t) in expected.items():
        if t.kind == "binary":
            continue
        x = brute.design(rows, t.used) if len(rows) else None
        res = None if x is None else brute.ols(x, rows["value"].to_numpy(float))
        if res is None:
            assert key not in got.index
            continue
        coef, se, df = res
        row = got.loc[key]
        fitted += 1
        assert math.isclose(row["coef"], coef, rel_tol=1e-7, abs_tol=1e-9), key
        assert math.isclose(row["se"], se, rel_tol=1e-7), key
        assert math.isclose(row["p_value"], brute.t_two_sided(coef / se, df), rel_tol=1e-5, abs_tol=1e-9), key
        half = (row["ci_upper"] - row["ci_lower"]) / 2
        assert math.isclose(brute.t_two_sided(half / se, df), 0.05, rel_tol=1e-5), key
        assert row["n"] == n and row["n_groups"] == 10 and not row["include_intermediates"]
        assert row["covariates"] == ",".join(t.used)
        assert np.isnan(row["odds_ratio"]) or row["odds_ratio"] is None
    assert fitted == len(got) and fitted > 0


def test_logistic_scan(spark, sf0001, expected):
    got = scans.association_scan_logistic(spark, sf0001).toPandas().set_index(["prs_name", "target_code"])
    checked = 0
    for key, (rows, n, t) in expected.items():
        if t.kind != "binary":
            continue
        y = rows["value"].to_numpy(float)
        x = brute.design(rows, t.used)
        if key not in got.index:
            # a model left out must have no finite estimate: separated or not a 0/1 outcome
            if x is not None and len(y) and np.isin(y, [0, 1]).all() and 0 < y.sum() < len(y):
                with np.errstate(all="ignore"):
                    try:
                        assert not brute.largest_logit_coefficient(x, y) < 12, key
                    except (np.linalg.LinAlgError, ValueError):
                        pass
            continue
        coef, se = brute.logit(x, y)
        row = got.loc[key]
        checked += 1
        assert math.isclose(row["coef"], coef, rel_tol=1e-6, abs_tol=1e-8), key
        assert math.isclose(row["se"], se, rel_tol=1e-6), key
        z = row["coef"] / row["se"]
        assert math.isclose(row["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(row["odds_ratio"], math.exp(row["coef"]), rel_tol=1e-9)
        assert math.isclose(row["ci_lower"], row["coef"] - 1.959964 * row["se"], rel_tol=1e-9, abs_tol=1e-12)
        assert row["n"] == n and row["sex_filter"] == (t.spec or "both")
    assert checked == len(got) and checked > 0


def test_two_by_two_equals_covariate_free_logistic(spark, sf0001):
    expected = brute.model_rows(sf0001, covariates=False)
    got = scans.association_two_by_two(spark, sf0001).toPandas().set_index(["prs_name", "target_code"])
    for key, (rows, n, t) in expected.items():
        if t.kind != "binary":
            continue
        y, c = rows["value"].to_numpy(float), rows["contrast"].to_numpy(int)
        a, b = int(((y == 1) & (c == 1)).sum()), int(((y == 0) & (c == 1)).sum())
        cc, d = int(((y == 1) & (c == 0)).sum()), int(((y == 0) & (c == 0)).sum())
        if min(a, b, cc, d) == 0 or not np.isin(y, [0, 1]).all():
            assert key not in got.index
            continue
        row = got.loc[key]
        assert (row["n_a"], row["n_b"], row["n_c"], row["n_d"]) == (a, b, cc, d)
        coef, se = brute.logit(np.column_stack([np.ones(len(c)), c]), y)
        assert math.isclose(row["coef"], coef, rel_tol=1e-8, abs_tol=1e-10)
        assert math.isclose(row["se"], se, rel_tol=1e-8)


def test_edges_of_several_group_counts_come_from_one_ranking(spark, sf0001):
    inputs = scans.ScanInputs.from_study(Study(spark, sf0001)).joined()
    ranks = scans.model_ranks(inputs, scans.GRID_GROUPS)
    for q in scans.GRID_GROUPS:
        shared, own = (sorted(map(tuple, e.select("score_id", "target_id", "n", "edges").collect())) for e in (scans.model_edges(inputs, q, ranks), scans.model_edges(inputs, q)))
        assert shared == own and shared
