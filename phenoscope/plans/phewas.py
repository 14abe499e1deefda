"""The whole association job: validate, scan, write result files, load the store.

Stages, each a Spark job over the whole input:

1. validation of the score manifest and the phenotype metadata (validated inputs and the
   exclusions are written as ';' all-quoted CSV next to the results);
2. the association scan (logistic models for binary phenotypes, least squares for the others);
3. one ';' separated, all-quoted result file per score and phenotype class, named
   ``<score>_regression_<class>_<q>groups_<withInter|noInter>.csv``;
4. the result files are read back and loaded into the store: each run is registered and the
   stable rows (SE below 5) are upserted by (run_id, target_code).

Each run writes its result files into a new folder, and loading is a keyed upsert in which the
latest written file wins, so a job stopped part way and started again neither loses nor doubles
rows. The incremental refresh fits only the scores the store does not hold yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.functions.columns import run_id
from phenoscope.plans.loads import load_results, load_runs
from phenoscope.plans.scans import DEFAULT_GROUPS, SCAN_COLUMNS, ScanInputs, scan
from phenoscope.plans.validation import phenotype_meta_check, score_manifest_check
from phenoscope.session import fresh_store_path, job_scope, materialize
from phenoscope.sinks.files import write_named_files
from phenoscope.sinks.store import Store
from phenoscope.sources.files import files_in, read_files
from phenoscope.sources.tables import Study

# Columns of a result file, in file order. Files of continuous phenotypes may lack those of the odds ratio.
RESULT_FILE_COLUMNS = (
    "PRS_name string, phenotype string, coef double, SE double, CI_lower double, CI_upper double, pvalue double, n bigint,"
    " n_groups bigint, include_intermediates string, covariates string, formula string, sex_filter string, OR double,"
    " OR_CI_lower double, OR_CI_upper double"
)
RESULT_FILE_REQUIRED = ("PRS_name", "phenotype", "coef", "SE", "pvalue")

RUN_COLUMNS = (
    "run_id", "prs_name", "target_code", "coef", "se", "ci_lower", "ci_upper", "p_value", "odds_ratio",
    "or_ci_lower", "or_ci_upper", "n", "logpxdir",
)


def formula(covariates: F.Column) -> F.Column:
    """Model text: 'value ~ PRS_group' then ' + ' and each covariate of the comma list."""
    extra = F.when(
        F.coalesce(covariates, F.lit("")) != "", F.concat(F.lit(" + "), F.regexp_replace(covariates, ",", " + "))
    ).otherwise(F.lit(""))
    return F.concat(F.lit("value ~ PRS_group"), extra)


def result_file_name(prs: F.Column, label: F.Column, groups: F.Column, inter: F.Column) -> F.Column:
    mode = F.when(inter, F.lit("withInter")).otherwise(F.lit("noInter"))
    return F.concat(prs, F.lit("_regression_"), label, F.lit("_"), groups.cast("string"), F.lit("groups_"), mode, F.lit(".csv"))


def with_run(fitted: DataFrame, targets: DataFrame) -> DataFrame:
    """Scan rows with the phenotype class as run label, the run id and the signed significance."""
    labels = targets.select("target_code", F.col("target_class").alias("label"))
    rows = fitted.join(F.broadcast(labels), "target_code")
    rid = run_id(F.col("prs_name"), F.col("label"), F.col("n_groups"), F.col("include_intermediates"))
    sign = F.coalesce(F.signum("coef"), F.lit(0.0))
    logp = F.when(F.col("p_value") > 0, -F.log10("p_value") * sign)
    return rows.withColumn("run_id", rid).withColumn("logpxdir", logp)


def result_file_rows(rows: DataFrame) -> DataFrame:
    """Scan rows (with ``label``) in result file columns, plus the file name they go to."""
    return rows.select(
        result_file_name(F.col("prs_name"), F.col("label"), F.col("n_groups"), F.col("include_intermediates")).alias(
            "file_name"
        ),
        F.col("prs_name").alias("PRS_name"),
        F.col("target_code").alias("phenotype"),
        "coef",
        F.col("se").alias("SE"),
        F.col("ci_lower").alias("CI_lower"),
        F.col("ci_upper").alias("CI_upper"),
        F.col("p_value").alias("pvalue"),
        "n",
        F.col("n_groups").cast("bigint").alias("n_groups"),
        F.col("include_intermediates").cast("string").alias("include_intermediates"),
        "covariates",
        formula(F.col("covariates")).alias("formula"),
        "sex_filter",
        F.col("odds_ratio").alias("OR"),
        F.col("or_ci_lower").alias("OR_CI_lower"),
        F.col("or_ci_upper").alias("OR_CI_upper"),
    )


def write_result_files(rows: DataFrame, folder: str) -> None:
    """One ';' separated, all-quoted file per score and class, under its plain name."""
    write_named_files(rows, folder, "file_name")


def read_result_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows of result files (paths, or all .csv files of a folder).

    The write time is that of the row's own ``written_at`` column, if its file has one, else the file's.
    """
    paths = files_in(spark, paths, ".csv") if isinstance(paths, str) else paths
    df = read_files(spark, paths, f"{RESULT_FILE_COLUMNS}, written_at timestamp", ";", RESULT_FILE_REQUIRED)
    return df.withColumn("written_at", F.coalesce("written_at", "file_time")).drop("file_time")


def run_phewas(
    inputs: ScanInputs,
    root: str,
    store: Store,
    scores: Sequence[str] | None = None,
    q: int = DEFAULT_GROUPS,
    include_intermediates: bool = False,
) -> DataFrame:
    """Scan (all scores, or ``scores``), write this run's result files, load the store; the rows fitted."""
    spark = inputs.scores.sparkSession
    fitted = scan(inputs.only_scores(scores), q, include_intermediates).select(*SCAN_COLUMNS)
    rows = materialize(with_run(fitted, inputs.targets))
    files = f"{root}/regressions/run-{uuid.uuid4().hex[:12]}"
    write_result_files(result_file_rows(rows), files)
    written = read_result_files(spark, files)
    load_runs(store, written)
    load_results(store, written)
    return rows.select(*RUN_COLUMNS)


def phewas_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the inputs, fit every score against every valid phenotype, write and load the results."""
    root = out_dir or fresh_store_path(spark, "phewas_run")
    score_manifest_check(spark, folder, f"{root}/validation")
    phenotype_meta_check(spark, folder, f"{root}/validation")
    with job_scope():
        inputs = ScanInputs.from_study(Study(spark, folder))
        return run_phewas(inputs, root, Store(spark, f"{root}/store"))


def scan_summary_of(rows: DataFrame) -> DataFrame:
    """Per score: results with an odds ratio (binary), without (continuous), and all."""
    return rows.groupBy("prs_name").agg(
        F.count_if(F.col("odds_ratio").isNotNull()).cast("bigint").alias("n_binary"),
        F.count_if(F.col("odds_ratio").isNull()).cast("bigint").alias("n_continuous"),
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
    )


def scan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(scan_summary_of(phewas_run(spark, folder)))


def association_result_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the scan's result files and return their rows as read back from the files."""
    root = out_dir or fresh_store_path(spark, "association_result_export")
    with job_scope():
        inputs = ScanInputs.from_study(Study(spark, folder))
        rows = materialize(with_run(scan(inputs).select(*SCAN_COLUMNS), inputs.targets))
    write_result_files(result_file_rows(rows), f"{root}/regressions")
    back = read_result_files(spark, f"{root}/regressions")
    return back.select("PRS_name", "phenotype", "coef", "SE", "pvalue", "OR", "formula")


def stored_scores(store: Store) -> list[str]:
    """Score names the result table holds (one short row per score)."""
    return sorted(r[0] for r in store.read("phewas_result").select("prs_name").distinct().collect())


def refresh_phewas(inputs: ScanInputs, root: str, store: Store) -> list[str]:
    """Fit and load only the present scores the store does not hold yet; returns their names."""
    present = sorted(r[0] for r in inputs.scores.select("prs_name").collect())
    done = set(stored_scores(store))
    todo = [s for s in present if s not in done]
    if todo:
        run_phewas(inputs, root, store, scores=todo)
    return todo


def stored_results(store: Store) -> DataFrame:
    return store.read("phewas_result").select(
        "run_id",
        "prs_name",
        "target_code",
        F.col("beta").alias("coef"),
        F.col("SE").alias("se"),
        "p_value",
        "n",
    )


def incremental_phewas_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the first half of the scores, then refresh with the full input; return the store."""
    root = out_dir or fresh_store_path(spark, "incremental_phewas_refresh")
    store = Store(spark, f"{root}/store")
    with job_scope():
        inputs = ScanInputs.from_study(Study(spark, folder))
        present = sorted(r[0] for r in inputs.scores.select("prs_name").collect())
        with job_scope():
            run_phewas(inputs, root, store, scores=present[: len(present) // 2])
        with job_scope():
            refresh_phewas(inputs, root, store)
    return stored_results(store)
