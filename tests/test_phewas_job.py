"""The whole association job: run ids, signed significance, the loaded store, the refresh, the grid."""

from __future__ import annotations

import hashlib
import math
import tempfile

import numpy as np

from phenoscope.plans import phewas, scans
from phenoscope.plans.scans import ScanInputs
from phenoscope.sinks.store import Store
from phenoscope.sources.tables import Study
from tests import brute


def test_run_rows_store_and_refresh(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = phewas.phewas_run(spark, sf0001, out_dir=root).toPandas()
    assert not rows.duplicated(["run_id", "target_code"]).any()
    targets = brute.read(sf0001, "phenotype_meta")
    for r in rows.itertuples():
        label = targets[targets["variable"] == r.target_code]["target_class"].min()
        key = f"{r.prs_name}|{label}|10|True|False"
        assert r.run_id == hashlib.sha1(key.encode()).hexdigest()[:12]
        if r.p_value is not None and r.p_value > 0:
            assert math.isclose(r.logpxdir, -math.log10(r.p_value) * np.sign(r.coef), rel_tol=1e-12, abs_tol=1e-15)
    stored = Store(spark, f"{root}/store").read("phewas_result").toPandas()
    stable = rows[rows["se"].isna() | (rows["se"] < 5)]
    assert sorted(zip(stored["run_id"], stored["target_code"])) == sorted(zip(stable["run_id"], stable["target_code"]))
    # a refresh of a store holding half the scores fits the rest and ends equal to the full store
    root2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = ScanInputs.from_study(Study(spark, sf0001))
    names = sorted(r[0] for r in inputs.scores.select("prs_name").collect())
    store2 = Store(spark, f"{root2}/store")
    phewas.run_phewas(inputs, root2, store2, scores=names[: len(names) // 2])
    fitted = phewas.refresh_phewas(inputs, root2, store2)
    assert fitted == [n for n in names[len(names) // 2 :] if n in set(rows["prs_name"])] or set(fitted) >= set(
        names[len(names) // 2 :]
    ) & set(rows["prs_name"])
    again = phewas.refresh_phewas(inputs, root2, store2)
    assert again == [n for n in names if n not in set(rows["prs_name"])]
    cols = ["run_id", "prs_name", "target_code", "coef", "se", "p_value", "n"]
    a = phewas.stored_results(store2).toPandas()[cols].sort_values(["run_id", "target_code"]).reset_index(drop=True)
    b = phewas.stored_results(Store(spark, f"{root}/store")).toPandas()[cols]
    b = b.sort_values(["run_id", "target_code"]).reset_index(drop=True)
    assert a[["run_id", "prs_name", "target_code", "n"]].equals(b[["run_id", "prs_name", "target_code", "n"]])
    assert np.allclose(a[["coef", "se", "p_value"]].to_numpy(float), b[["coef", "se", "p_value"]].to_numpy(float))


def test_grid_with_quartiles_and_intermediates(spark, sf0001):
    grid = scans.association_grid(spark, sf0001).toPandas()
    assert set(zip(grid["n_groups"], grid["include_intermediates"])) <= {(4, False), (4, True), (10, False), (10, True)}
    expected = brute.model_rows(sf0001, q=4, inter=True)
    sub = grid[(grid["n_groups"] == 4) & grid["include_intermediates"]].set_index(["prs_name", "target_code"])
    checked = 0
    for key, (rows, n, t) in expected.items():
        if t.kind == "binary" or key not in sub.index:
            continue
        x = brute.design(rows, t.used)
        coef, se, _ = brute.ols(x, rows["value"].to_numpy(float))
        assert math.isclose(sub.loc[key, "coef"], coef, rel_tol=1e-7, abs_tol=1e-9), key
        assert math.isclose(sub.loc[key, "se"], se, rel_tol=1e-7), key
        assert sub.loc[key, "n"] == n
        checked += 1
    assert checked > 0
