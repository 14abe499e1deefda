"""Multiple-testing cut-offs over association results.

A slice is the set of results shown together (one score, class, group count and reference
mode); it holds at most one row per phenotype, so the rank window of the false-discovery rule
is bounded by the phenotype list, and every slice is handled in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fdr_cutoff(df: DataFrame, slice_cols: Sequence[str], alpha: float) -> DataFrame:
    """Benjamini-Hochberg cut-off per slice: the largest sorted p(i) with p(i) <= i*alpha/m, else alpha/m."""
    slice_cols = list(slice_cols)
    rows = df.where(F.col("p_value").isNotNull())
    w = Window.partitionBy(*slice_cols).orderBy("p_value") if slice_cols else Window.orderBy("p_value")
    whole = Window.partitionBy(*slice_cols) if slice_cols else Window.partitionBy(F.lit(0))
    ranked = rows.select(
        *slice_cols, "p_value", F.row_number().over(w).alias("_i"), F.count(F.lit(1)).over(whole).alias("_m")
    )
    ok = F.col("p_value") <= F.col("_i") * F.lit(alpha) / F.col("_m")
    agg = ranked.groupBy(*slice_cols).agg(
        F.max(F.when(ok, F.col("p_value"))).alias("_best"), F.first("_m").alias("m")
    )
    return agg.select(*slice_cols, "m", F.coalesce("_best", F.lit(alpha) / F.col("m")).alias("cutoff"))


def significance_slices(joined: DataFrame, slice_cols: Sequence[str], alpha: float) -> DataFrame:
    """Bonferroni by domain, Bonferroni over the slice, and the false-discovery cut-off, per slice."""
    slice_cols = list(slice_cols)
    rows = joined.where(F.col("p_value").isNotNull())
    counts = rows.groupBy(*slice_cols).agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("domain").alias("_domains")
    )
    fdr = fdr_cutoff(rows, slice_cols, alpha).select(*slice_cols, F.col("cutoff").alias("fdr"))
    cond = None
    for c in slice_cols:
        term = counts[c].eqNullSafe(fdr[c])
        cond = term if cond is None else cond & term
    out = counts.join(fdr, cond).select(*[counts[c] for c in slice_cols], "m", "_domains", "fdr")
    return out.select(
        *slice_cols,
        F.col("m").cast("bigint").alias("m"),
        F.when(F.col("_domains") > 0, F.lit(alpha) / F.col("_domains")).alias("bonferroni_domain"),
        (F.lit(alpha) / F.col("m")).alias("bonferroni_global"),
        "fdr",
    )


def bonferroni_by_class(joined: DataFrame, alpha: float) -> DataFrame:
    """The older rule: alpha divided by the number of classes a score was tested in."""
    rows = joined.where(F.col("p_value").isNotNull())
    per = rows.groupBy("prs_name").agg(F.countDistinct("target_class").alias("n_classes"))
    return per.select(
        "prs_name",
        F.col("n_classes").cast("bigint").alias("n_classes"),
        F.when(F.col("n_classes") > 0, F.lit(alpha) / F.col("n_classes")).alias("cutoff"),
    )
