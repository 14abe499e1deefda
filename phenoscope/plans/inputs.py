"""Derived inputs shared by the jobs: the target table, present scores and parsed result rows.

All of them are small per-phenotype or per-score tables except ``result_rows``, which grows with
the number of result files; none of them sorts or collects a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoscope.functions.columns import RESULT_FILE_PATTERN, kind, run_id, sex_spec, truthy
from phenoscope.session import keep
from phenoscope.sources.clean import phenotype_clean
from phenoscope.sources.tables import Study

META_COLUMNS = ("variable", "description", "target_class", "class_file", "domain", "target_type", "sex", "covariates")
TARGET_COLUMNS = ("description", "target_class", "class_file", "domain", "target_type", "sex", "covariates")
# A variable listed on several metadata rows takes the first row in this order.
TARGET_ORDER = ("target_class", "class_file", "description", "domain", "target_type", "sex", "covariates")

# Minimum number of cases a binary phenotype needs to be tested.
MIN_CASES = 10


def class_files(cells: DataFrame) -> DataFrame:
    """Distinct class files that have at least one cell."""
    return cells.select("class_file").distinct()


def variables_present(cells: DataFrame) -> DataFrame:
    """Distinct (class_file, variable) pairs that have at least one cell."""
    return cells.select("class_file", "variable").distinct()


def target_rows(meta: DataFrame, cells: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One target per distinct variable: its first metadata row by (target_class, class_file, description).

    ``files`` (distinct class_file values that have cells) may be given when already at hand.
    """
    order = F.struct(*[F.col(c) for c in TARGET_ORDER])
    first = meta.groupBy("variable").agg(F.min(order).alias("_m"))
    targets = first.select(F.col("variable").alias("target_code"), *[F.col(f"_m.{c}").alias(c) for c in TARGET_COLUMNS])
    files = (class_files(cells) if files is None else files).withColumn("file_exists", F.lit(True))
    return targets.join(F.broadcast(files), "class_file", "left").select(
        "target_code", *TARGET_COLUMNS, F.coalesce(F.col("file_exists"), F.lit(False)).alias("file_exists")
    )


def case_table(values: DataFrame) -> DataFrame:
    """Cases (values equal to 1) per (class_file, variable) that has cells: one short row per variable."""
    return values.groupBy("class_file", "variable").agg(F.count_if(F.col("value") == 1).alias("_cases"))


def meta_check(
    meta: DataFrame, values: DataFrame | None, min_cases: int = MIN_CASES, per_var: DataFrame | None = None
) -> DataFrame:
    """Each distinct metadata row judged against the cleaned phenotype values and the minimum-case rule."""
    per_var = case_table(values) if per_var is None else per_var
    files = per_var.select("class_file").distinct().withColumn("file_exists", F.lit(True))
    rows = meta.select(*META_COLUMNS).distinct()
    joined = rows.join(F.broadcast(per_var.withColumn("variable_present", F.lit(True))), ["class_file", "variable"], "left")
    joined = joined.join(F.broadcast(files), "class_file", "left")
    k = kind("target_type")
    file_exists = F.coalesce(F.col("file_exists"), F.lit(False))
    present = F.coalesce(F.col("variable_present"), F.lit(False))
    n_cases = F.when(k == "binary", F.coalesce(F.col("_cases"), F.lit(0))).cast("bigint")
    out = joined.select(
        *META_COLUMNS,
        k.alias("kind"),
        file_exists.alias("file_exists"),
        present.alias("variable_present"),
        n_cases.alias("n_cases"),
    )
    enough = (F.coalesce(F.col("kind"), F.lit("")) != "binary") | (F.col("n_cases") >= min_cases)
    return out.withColumn("valid", F.col("file_exists") & F.col("variable_present") & enough)


def valid_targets(
    meta: DataFrame, values: DataFrame | None, cells: DataFrame, min_cases: int = MIN_CASES, per_var: DataFrame | None = None
) -> DataFrame:
    """Targets whose chosen metadata row passes validation, with kind and sex spec.

    The per-variable case table (``per_var``, when already at hand) is computed once and kept: it is one short
    row per variable and serves both the file check and the case rule.
    """
    per_var = keep(case_table(values)) if per_var is None else per_var
    targets = target_rows(meta, cells, per_var.select("class_file").distinct())
    check = meta_check(meta, values, min_cases, per_var).withColumnRenamed("variable", "target_code")
    keys = ["target_code", *TARGET_COLUMNS]
    cond = None
    for c in keys:
        term = targets[c].eqNullSafe(check[c])
        cond = term if cond is None else cond & term
    ok = targets.join(check.where("valid"), cond, "left_semi")
    return ok.withColumn("kind", kind("target_type")).withColumn("sex_spec", sex_spec("sex"))


def manifest_present(manifest: DataFrame, score_value: DataFrame) -> DataFrame:
    """Distinct manifest rows with ``present`` (a score line came from the path) and ``n_lines``."""
    lines = score_value.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    rows = manifest.select("name", "path", "label", "sex").distinct()
    joined = rows.join(F.broadcast(lines), rows["path"] == lines["source_file"], "left")
    return joined.select(
        "name",
        "path",
        "label",
        F.lower(F.trim("sex")).alias("sex_spec"),
        F.col("n_lines").isNotNull().alias("present"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.col("sex"),
    )


def score_rows(manifest: DataFrame, score_value: DataFrame) -> DataFrame:
    """One row per present score name: the first present manifest row by path."""
    present = manifest_present(manifest, score_value).where("present")
    first = present.groupBy("name").agg(F.min(F.struct("path", "label", "sex")).alias("_m"))
    return first.select(
        F.col("name").alias("prs_name"),
        F.col("_m.path").alias("path"),
        F.col("_m.label").alias("label"),
        F.col("_m.sex").alias("sex"),
        F.concat(F.lit("scores_root/"), F.col("_m.path")).alias("full_path"),
    )


def matching_results(results: DataFrame) -> DataFrame:
    """Result file rows whose name carries run parameters, with them parsed and the run id."""
    fn = F.col("file_name")
    parsed = results.where(fn.rlike(RESULT_FILE_PATTERN)).select(
        "*",
        F.regexp_extract(fn, RESULT_FILE_PATTERN, 1).alias("_prs"),
        F.regexp_extract(fn, RESULT_FILE_PATTERN, 2).alias("_label"),
        F.regexp_extract(fn, RESULT_FILE_PATTERN, 3).alias("_groups"),
        (F.regexp_extract(fn, RESULT_FILE_PATTERN, 4) == "withInter").alias("_inter"),
    )
    return parsed.withColumn("run_id", run_id(F.col("_prs"), F.col("_label"), F.col("_groups"), F.col("_inter")))


def result_rows(results: DataFrame, with_written_at: bool = False) -> DataFrame:
    """Stable result rows in store columns, one per (run_id, target_code): the latest written."""
    m = matching_results(results).where(F.col("SE").isNull() | (F.col("SE") < 5))
    cols = [
        F.col("_prs").alias("prs_name"),
        F.col("phenotype").alias("target_code"),
        F.col("OR").alias("odds_ratio"),
        F.col("OR_CI_lower").alias("ci_low"),
        F.col("OR_CI_upper").alias("ci_high"),
        F.col("pvalue").alias("p_value"),
        F.col("coef").alias("beta"),
        F.col("SE"),
        F.col("CI_lower"),
        F.col("CI_upper"),
        F.col("n"),
        F.col("n_groups"),
        truthy("include_intermediates").alias("include_intermediates"),
        F.col("covariates"),
        F.col("formula"),
        F.col("sex_filter"),
        F.col("written_at"),
    ]
    struct = F.max_by(F.struct(*cols), F.col("written_at")).alias("_r")
    latest = m.groupBy("run_id", F.col("phenotype").alias("_tc")).agg(struct)
    out_cols = [
        "prs_name", "target_code", "odds_ratio", "ci_low", "ci_high", "p_value", "beta", "SE", "CI_lower",
        "CI_upper", "n", "n_groups", "include_intermediates", "covariates", "formula", "sex_filter",
    ]
    if with_written_at:
        out_cols.append("written_at")
    return latest.select("run_id", *[F.col(f"_r.{c}").alias(c) for c in out_cols])


def run_rows(results: DataFrame) -> DataFrame:
    """One row per analysis run found among matching result file names."""
    m = matching_results(results).select("run_id", "_prs", "_label", "_groups", "_inter").distinct()
    return m.select(
        "run_id",
        F.col("_prs").alias("prs_name"),
        F.col("_label").alias("label"),
        F.col("_groups").cast("int").alias("n_groups"),
        F.col("_inter").alias("include_intermediates"),
        F.lit(True).alias("normalize"),
    ).dropDuplicates(["run_id"])


class Inputs:
    """Cleaned and derived inputs of one study folder, built lazily."""

    def __init__(self, study: Study):
        self.study = study

    @property
    def values(self) -> DataFrame:
        return phenotype_clean(self.study.phenotype_cell)

    @property
    def targets(self) -> DataFrame:
        return target_rows(self.study.phenotype_meta, self.study.phenotype_cell)

    @property
    def valid_targets(self) -> DataFrame:
        return valid_targets(self.study.phenotype_meta, self.values, self.study.phenotype_cell)

    @property
    def scores(self) -> DataFrame:
        return score_rows(self.study.score_manifest, self.study.score_value)

    @property
    def results(self) -> DataFrame:
        return result_rows(self.study.assoc_result_file)
