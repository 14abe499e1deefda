"""Covariates named in the phenotype metadata: any participant column may be one, others fail."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd

from phenoscope.plans import scans
from tests import brute


def study_with_covariates(src: str, extra: dict[str, str]) -> str:
    """A copy of a table folder whose metadata gives some variables other covariate lists."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name != "phenotype_meta.parquet":
            os.symlink(os.path.join(src, name), os.path.join(out, name))
    meta = pd.read_parquet(os.path.join(src, "phenotype_meta.parquet"))
    for variable, covs in extra.items():
        meta.loc[meta["variable"] == variable, "covariates"] = covs
    meta.to_parquet(os.path.join(out, "phenotype_meta.parquet"))
    return out


def test_participant_column_is_used_and_unknown_name_fails_the_model(spark, sf0001):
    # made up for the test: glucose models adjust for two genetic components, and tg names a
    # covariate the participant table does not have
    folder = study_with_covariates(sf0001, {"glucose": "pc1, pc2", "tg": "waist_cm"})
    got = scans.association_scan_linear(spark, folder).toPandas().set_index(["prs_name", "target_code"])
    assert not (got.index.get_level_values("target_code") == "tg").any()
    rows = got[got.index.get_level_values("target_code") == "glucose"]
    assert len(rows) > 0 and (rows["covariates"] == "age,sex,pc1,pc2").all()
    expected = brute.model_rows(folder)
    for key, r in rows.iterrows():
        mrows, n, t = expected[key]
        assert t.used == ["age", "sex", "pc1", "pc2"]
        coef, se, _ = brute.ols(brute.design(mrows, t.used), mrows["value"].to_numpy(float))
        assert math.isclose(r["coef"], coef, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r["se"], se, rel_tol=1e-7)
