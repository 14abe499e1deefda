"""Display views over the association lookup: the table users download and the plot data."""

from __future__ import annotations

import math

import numpy as np

from phenoscope.plans import lookups


def test_association_table_rounds_and_formats(spark, sf001, scratch_dir):
    lookup = lookups.association_lookup_job(spark, sf001).toPandas()
    table = lookups.association_table_job(spark, sf001, out_dir=f"{scratch_dir}/table").toPandas()
    lookup = lookup[lookup["P"].notna()].set_index("Code")
    assert set(table["Code"]) == set(lookup.index)
    for r in table.itertuples():
        src = lookup.loc[r.Code]
        assert r.P == src["P"]
        assert r.p_text == f"{src['P']:.2e}"
        for col, txt in (("beta", "beta_text"), ("odds_ratio", "or_text"), ("CI_5", "ci5_text"), ("CI_95", "ci95_text")):
            v = src[col]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert getattr(r, txt) == "N/A"
            else:
                assert getattr(r, txt) == f"{v:.4f}"
                assert getattr(r, col) == float(np.round(v, 6))


def test_phewas_points_orders_and_flags(spark, sf001):
    lookup = lookups.association_lookup_job(spark, sf001).toPandas()
    pts = lookups.phewas_points_job(spark, sf001).toPandas().sort_values("x")
    rows = lookup[lookup["P"].notna()].copy()
    m = len(rows)
    p = np.sort(rows["P"].to_numpy(float))
    ok = [p[i] for i in range(m) if p[i] <= (i + 1) * 0.05 / m]
    cutoff = max(ok) if ok else 0.05 / m
    assert list(pts["x"]) == list(range(m))
    rows = rows.sort_values(["class", "domain", "logpxdir", "Code"], na_position="last")
    assert list(pts["Code"]) == list(rows["Code"])
    assert np.allclose(pts["cutoff"], cutoff)
    lp = rows["logpxdir"].to_numpy(float)
    assert list(pts["hit"]) == list(~np.isnan(lp) & (np.abs(lp) > -math.log10(cutoff)))
    absx = np.abs(lp[~np.isnan(lp)])
    q99 = np.quantile(absx, 0.99) if len(absx) else 1.0
    assert np.allclose(pts["ycap"], 1.2 * max(1.0, q99))


def test_lookups_over_a_store_without_targets_answer_empty(spark, scratch_dir):
    from phenoscope.sinks.store import Store

    tables = lookups.StoreTables(Store(spark, f"{scratch_dir}/empty-store"))
    assert lookups.target_classes(tables.targets).count() == 0
    assert lookups.target_list(tables.targets).count() == 0
