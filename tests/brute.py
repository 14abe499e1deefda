"""Brute-force statement of the association scans in pandas and NumPy, for small table folders.

It follows the written rules step by step, one model at a time, so it shares no code or plan
with the Spark jobs it checks.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def people(folder: str) -> pd.DataFrame:
    p = read(folder, "participant").sort_values("updated_at").groupby("participant_id").tail(1).copy()
    s = p["sex"].astype("string").str.strip().str.lower()
    p["sex"] = s.where(s.isin(["male", "female"]), None)
    p["bmi"] = p["bmi"].where(~np.isnan(p["bmi"].astype(float)), None)
    return p


def scores(folder: str) -> pd.DataFrame:
    s = read(folder, "score_value").sort_values("loaded_at").groupby(["score_name", "participant_id"]).tail(1).copy()
    s["prs"] = s["prs"].astype(float)
    return s[s["prs"].notna() & ~np.isnan(s["prs"])]


def values(folder: str) -> pd.DataFrame:
    c = read(folder, "phenotype_cell").drop_duplicates(["class_file", "variable", "participant_id"]).copy()
    v = pd.to_numeric(c["cell"].str.strip(), errors="coerce")
    c["value"] = v.where(np.isfinite(v), np.nan)
    return c[["class_file", "variable", "participant_id", "value"]]


def sex_spec(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    x = str(x).strip().lower()
    return x if x in ("male", "female") else None


def score_specs(folder: str) -> dict[str, str | None]:
    m = read(folder, "score_manifest").drop_duplicates()
    present = m[m["path"].isin(set(read(folder, "score_value")["source_file"]))]
    first = present.sort_values(["name", "path"]).groupby("name").head(1)
    return {r.name: sex_spec(r.sex) for r in first.itertuples()}


def valid_targets(folder: str, min_cases: int = 10) -> pd.DataFrame:
    meta = read(folder, "phenotype_meta").drop_duplicates()
    vals = values(folder)
    order = ["target_class", "class_file", "description", "domain", "target_type", "sex", "covariates"]
    first = meta.sort_values(["variable", *order], na_position="first").groupby("variable").head(1)
    out = []
    for r in first.itertuples():
        v = vals[(vals["class_file"] == r.class_file) & (vals["variable"] == r.variable)]
        if v.empty:
            continue
        kind = str(r.target_type).strip().lower()
        if kind == "binary" and (v["value"] == 1).sum() < min_cases:
            continue
        extra = [] if r.covariates is None else [x.strip() for x in r.covariates.split(",")]
        used = []
        for c in ["age", "sex", *[x for x in extra if x]]:
            if c not in used:
                used.append(c)
        out.append(
            {"target_code": r.variable, "class_file": r.class_file, "kind": kind, "spec": sex_spec(r.sex), "used": used}
        )
    return pd.DataFrame(out)


def quantile_groups(x: np.ndarray, q: int) -> np.ndarray:
    s = np.sort(x)
    n = len(s)
    edges = []
    for i in range(q + 1):
        v = (n - 1) * i / q
        lo = int(math.floor(v))
        e = s[lo] if lo + 1 >= n else s[lo] + (s[lo + 1] - s[lo]) * (v - lo)
        edges.append(e)
    edges = np.unique(np.array(edges))
    if len(edges) < 2:
        return np.full(n, -1)
    return np.maximum(np.array([(edges < xi).sum() for xi in x]) - 1, 0)


def model_rows(folder: str, q: int = 10, inter: bool = False, covariates: bool = True) -> dict:
    """(score, target) -> (rows frame, n, target info)."""
    ppl = people(folder)
    sc = scores(folder)
    vals = values(folder)
    out = {}
    for s, sspec in score_specs(folder).items():
        srows = sc[sc["score_name"] == s].merge(ppl, on="participant_id", how="left")
        for t in valid_targets(folder).itertuples():
            v = vals[(vals["class_file"] == t.class_file) & (vals["variable"] == t.target_code)]
            rows = srows.merge(v[["participant_id", "value"]], on="participant_id")
            for spec in (sspec, t.spec):
                if spec is not None:
                    rows = rows[rows["sex"] == spec]
            rows = rows[rows["value"].notna()].copy()
            n = len(rows)
            if n == 0:
                continue
            g = quantile_groups(rows["prs"].to_numpy(float), q)
            if (g < 0).any():
                if not inter:
                    continue
                continue
            rows["grp"] = g
            top = g.max()
            if inter:
                rows["contrast"] = (g == top).astype(int)
            else:
                rows = rows[(g == top) | (g == 0)].copy()
                rows["contrast"] = (rows["grp"] == top).astype(int)
            if covariates:
                if any(c not in rows.columns for c in t.used):
                    continue  # a covariate the cohort file lacks: the model cannot be fitted
                for c in t.used:
                    rows = rows[rows[c].notna()]
            out[(s, t.target_code)] = (rows, n, t)
    return out


def design(rows: pd.DataFrame, used: list[str]) -> np.ndarray:
    cols = [np.ones(len(rows)), rows["contrast"].to_numpy(float)]
    for c in used:
        col = rows[c]
        if col.dtype == object or str(col.dtype).startswith("string"):
            for lev in sorted(col.dropna().unique())[1:]:
                cols.append((col == lev).to_numpy(float))
        else:
            cols.append(col.to_numpy(float))
    x = np.column_stack(cols)
    keep = [0]
    for j in range(1, x.shape[1]):
        if np.ptp(x[:, j]) == 0:
            continue
        trial = x[:, keep + [j]]
        if np.linalg.matrix_rank(trial, tol=1e-8 * max(1.0, np.abs(trial).max()) * len(x)) == len(keep) + 1:
            keep.append(j)
    return x[:, keep] if 1 in keep else None


def ols(x: np.ndarray, y: np.ndarray):
    n, k = x.shape
    df = n - k
    if df < 1:
        return None
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / df
    cov = s2 * np.linalg.inv(x.T @ x)
    return beta[1], math.sqrt(cov[1, 1]), df


def logit(x: np.ndarray, y: np.ndarray):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        w = p * (1 - p)
        h = (x * w[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            break
    p = 1 / (1 + np.exp(-(x @ beta)))
    h = (x * (p * (1 - p))[:, None]).T @ x
    return beta[1], math.sqrt(np.linalg.inv(h)[1, 1])


def largest_logit_coefficient(x: np.ndarray, y: np.ndarray) -> float:
    """Largest absolute coefficient after 100 Newton steps; large values mean no finite estimate."""
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        h = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(h, x.T @ (y - p))
    return float(np.max(np.abs(beta)))


def t_two_sided(t: float, df: int) -> float:
    """Two-sided Student t tail by numeric integration of the density (independent of the library)."""
    t = abs(t)
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    # integrate density over [0, t] with Simpson's rule on a fine grid
    m = 20000
    xs = np.linspace(0.0, t, 2 * m + 1)
    f = np.exp(logc - (df + 1) / 2 * np.log1p(xs**2 / df))
    h = t / (2 * m)
    area = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return max(0.0, 1.0 - 2.0 * area)
