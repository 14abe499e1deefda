"""Locally weighted scatterplot smoothing (LOWESS) of many short curves at once.

A curve is one group of points (for the prevalence plot: at most one point per score percentile),
so it is small and bounded by the number of groups of the scan, not by the cohort. Each curve is
smoothed inside one task by ``applyInPandas``; all curves of a query are spread over the tasks.

Rule, with n points of a curve and k = floor(frac * n) neighbours:

* at each x, the k points nearest in x (on equal distance the lower x first), h = the largest of
  their distances, tricube weights (1 - (d/h)^3)^3 times the robustness weights, and the weighted
  straight-line fit evaluated at x;
* the first pass uses robustness weights 1; three more passes use bisquare weights
  (1 - (r / 6s)^2)^2 for |r| < 6s, else 0, from the residuals r of the previous pass and
  s = median |r| (when s is zero the fit is exact at most points and the passes stop);
* k < 2 gives no fit (null).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROBUST_PASSES = 3


def _local_fit(x: np.ndarray, y: np.ndarray, robust: np.ndarray, k: int) -> np.ndarray:
    n = len(x)
    fit = np.empty(n)
    for i in range(n):
        d = np.abs(x - x[i])
        # nearest k by distance, lower x first on equal distance (x is sorted ascending)
        order = np.lexsort((x, d))[:k]
        h = d[order].max()
        if h > 0:
            w = (1.0 - (d[order] / h) ** 3) ** 3
        else:
            w = np.ones(len(order))
        w = w * robust[order]
        sw = w.sum()
        if sw <= 0:
            fit[i] = np.nan
            continue
        xs, ys = x[order], y[order]
        mx = (w * xs).sum() / sw
        my = (w * ys).sum() / sw
        sxx = (w * (xs - mx) ** 2).sum()
        if sxx <= 1e-12 * max(1.0, (w * xs**2).sum()):
            fit[i] = my
        else:
            slope = (w * (xs - mx) * (ys - my)).sum() / sxx
            fit[i] = my + slope * (x[i] - mx)
    return fit


def lowess(x: np.ndarray, y: np.ndarray, frac: float) -> np.ndarray:
    """Smoothed values at each x of one curve (x ascending); all NaN when fewer than 2 neighbours."""
    n = len(x)
    k = int(np.floor(frac * n))
    if k < 2:
        return np.full(n, np.nan)
    robust = np.ones(n)
    fit = _local_fit(x, y, robust, k)
    for _ in range(ROBUST_PASSES):
        r = y - fit
        s = np.nanmedian(np.abs(r))
        # residuals all but vanish: the fit cannot improve, and the bisquare scale is undefined
        if not np.isfinite(s) or s <= 1e-12 * max(1.0, float(np.nanmean(np.abs(y)))):
            break
        u = r / (6.0 * s)
        robust = np.where(np.abs(u) < 1.0, (1.0 - u**2) ** 2, 0.0)
        fit = _local_fit(x, y, robust, k)
    return fit


def lowess_frame(df: DataFrame, keys: Sequence[str], x: str, y: str, out: str, frac: float) -> DataFrame:
    """``df`` (keys, x, y) with ``out``, the LOWESS fit of y on x within each group of ``keys``."""
    keys = list(keys)
    fields = [df.schema[c] for c in (*keys, x, y)]
    schema = T.StructType([*fields, T.StructField(out, T.DoubleType())])

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x, kind="stable").reset_index(drop=True)
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        fit = lowess(xs, ys, frac)
        res = pdf[[*keys, x, y]].copy()
        res[out] = pd.Series(fit).where(~np.isnan(fit), None)
        return res

    return df.select(*keys, x, y).groupBy(*keys).applyInPandas(smooth, schema)
