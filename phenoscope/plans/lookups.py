"""Lookup queries over the results store, as the result browser asks them.

The query functions take the store tables as DataFrames (``results`` = the result table,
``targets`` = the target table, ``gwas`` = source-study metadata), so they run the same over a
loaded store (:class:`StoreTables`) or over tables derived straight from a study folder. The
``(spark, folder)`` jobs below build the tables from the study's raw inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.functions.columns import covariate_list, fixed4, round_half_even, sci2, signed_log_p
from phenoscope.operators.significance import bonferroni_by_class, fdr_cutoff, significance_slices
from phenoscope.plans.inputs import Inputs, result_rows, target_rows
from phenoscope.plans.loads import gwas_rows
from phenoscope.sinks.files import export_single_csv
from phenoscope.sinks.store import Store
from phenoscope.session import fresh_store_path
from phenoscope.sources.tables import Study

ALPHA = 0.05
BASE_COVARIATES = ["age", "sex"]


class StoreTables:
    """The tables of a results store; a table not loaded yet reads as empty, so lookups answer with no rows."""

    def __init__(self, store: Store):
        self.store = store

    @property
    def results(self) -> DataFrame:
        return self.store.read("phewas_result")

    @property
    def targets(self) -> DataFrame:
        return self.store.read("target")

    @property
    def gwas(self) -> DataFrame:
        return self.store.read("gwas_metadata")


# ---------------------------------------------------------------- simple lookups


def target_classes(targets: DataFrame) -> DataFrame:
    """Distinct non-blank classes as stored, sorted."""
    c = F.col("target_class")
    return targets.where(c.isNotNull() & (F.trim(c) != "")).select("target_class").distinct().orderBy("target_class")


def gwas_names(gwas: DataFrame) -> DataFrame:
    """Display name of each study: label, or name when the label is missing."""
    return gwas.select("name", F.coalesce("label", "name").alias("display")).orderBy("display")


def gwas_code(gwas: DataFrame, inputs: DataFrame) -> DataFrame:
    """Score code for each typed display name: smallest name whose label or name equals it, else the input."""
    by_label = inputs.join(gwas.select(F.col("label").alias("input"), "name"), "input")
    by_name = inputs.join(gwas.select(F.col("name").alias("input"), "name"), "input")
    found = by_label.unionByName(by_name).groupBy("input").agg(F.min("name").alias("_code"))
    return inputs.join(found, "input", "left").select("input", F.coalesce("_code", "input").alias("code"))


def score_groups(results: DataFrame) -> DataFrame:
    """Per score: the group counts it was run with, and whether any run kept intermediate groups."""
    return results.groupBy("prs_name").agg(
        F.array_sort(F.collect_set("n_groups")).alias("n_groups_list"),
        F.coalesce(F.bool_or("include_intermediates"), F.lit(False)).alias("any_intermediates"),
    )


def target_code_by_description(targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Smallest code whose description and type equal the pair exactly; null when none."""
    found = targets.groupBy("description", "target_type").agg(F.min("target_code").alias("target_code"))
    return pairs.join(found, ["description", "target_type"], "left").select("description", "target_type", "target_code")


def target_types(targets: DataFrame) -> DataFrame:
    return targets.select("target_code", "target_type")


def gwas_footer(gwas: DataFrame) -> DataFrame:
    """Source, population and sample size of each labelled study."""
    return gwas.where(F.col("label").isNotNull()).select(
        "label", "name", "source", "sumstats_source", "prevalence_mean_source", "population", "n"
    )


def target_list(targets: DataFrame) -> DataFrame:
    return targets.select("target_code", "description", "target_class", "domain", "target_type", "sex").orderBy(
        "target_code"
    )


def browse(
    results: DataFrame,
    filters: dict[str, object],
    sort: Sequence[Column],
    page: int,
    size: int,
    columns: Sequence[str],
) -> DataFrame:
    """One page of the filtered, sorted table; ``pos`` is the 1-based position in the full order.

    Only the first (page + 1) * size rows of the order are kept per task (a top-k), never the
    whole table.
    """
    df = results
    for c, v in filters.items():
        if v is not None and not (isinstance(v, str) and v.strip() == ""):
            df = df.where(F.col(c) == F.lit(v))
    head = df.orderBy(*sort).limit((page + 1) * size)
    numbered = head.withColumn("pos", F.row_number().over(Window.orderBy(*sort)).cast("int"))
    return numbered.where(F.col("pos") > page * size).select("pos", *columns)


def classes_for_score(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Classes each score has results in, ascending, and the class shown first."""
    joined = results.select("prs_name", "target_code").join(targets.select("target_code", "target_class"), "target_code")
    classes = (
        joined.where(F.col("target_class").isNotNull())
        .select("prs_name", "target_class")
        .distinct()
        .groupBy("prs_name")
        .agg(F.array_sort(F.collect_list("target_class")).alias("classes"))
    )
    scores = results.select("prs_name").distinct()
    out = scores.join(classes, "prs_name", "left").select(
        "prs_name", F.coalesce("classes", F.array().cast("array<string>")).alias("classes")
    )
    default = F.coalesce(
        _first_containing("classes", "phecode"),
        _first_containing("classes", "icd"),
        F.try_element_at("classes", F.lit(1)),
        F.lit("Phecodes"),
    )
    return out.withColumn("default_class", default)


def _first_containing(array_col: str, text: str) -> Column:
    """First element of an array column containing ``text``, ignoring case; null when none."""
    return F.try_element_at(F.filter(array_col, lambda c: F.lower(c).contains(text)), F.lit(1))


def covariate_lists(targets: DataFrame) -> DataFrame:
    return targets.select("target_code", covariate_list(BASE_COVARIATES, F.col("covariates")).alias("covariates"))


def with_signed_log_p(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Result rows left-joined to their target, with ``logpxdir``."""
    joined = results.join(
        F.broadcast(targets.select("target_code", "target_type", "target_class", "domain", "description")),
        "target_code",
        "left",
    )
    return joined.withColumn(
        "logpxdir", signed_log_p(F.col("p_value"), F.col("beta"), F.col("odds_ratio"), F.col("target_type"))
    )


def signed_log_p_table(results: DataFrame, targets: DataFrame) -> DataFrame:
    return with_signed_log_p(results, targets).select("run_id", "target_code", "target_type", "logpxdir")


def significance_cutoffs(results: DataFrame, targets: DataFrame, alpha: float = ALPHA) -> DataFrame:
    joined = results.join(F.broadcast(targets.select("target_code", "target_class", "domain")), "target_code")
    return significance_slices(joined, ["prs_name", "target_class", "n_groups", "include_intermediates"], alpha)


def significant_hits(results: DataFrame, targets: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Associations beyond the false-discovery cut-off of their slice."""
    slice_cols = ["prs_name", "target_class", "n_groups", "include_intermediates"]
    cut = significance_cutoffs(results, targets, alpha).select(*slice_cols, "fdr")
    rows = with_signed_log_p(results, targets).where(F.col("logpxdir").isNotNull())
    cond = None
    for c in slice_cols:
        term = rows[c].eqNullSafe(cut[c])
        cond = term if cond is None else cond & term
    joined = rows.join(F.broadcast(cut), cond).select(
        "run_id", "target_code", rows["prs_name"], rows["target_class"], "logpxdir", "fdr"
    )
    bound = -F.log10("fdr")
    return joined.where((F.col("logpxdir") > bound) | (F.col("logpxdir") < -bound))


def bonferroni_classes(results: DataFrame, targets: DataFrame, alpha: float = ALPHA) -> DataFrame:
    joined = results.join(F.broadcast(targets.select("target_code", "target_class")), "target_code", "left")
    return bonferroni_by_class(joined, alpha)


# ---------------------------------------------------------------- association views


def reference_filter(reference: str | None) -> Column:
    """'rest' keeps runs with intermediates, 'low' (or 'low + intermediate' as 'rest') the others,
    null keeps both; any other text keeps nothing."""
    if reference is None:
        return F.lit(True)
    ref = "rest" if reference == "low + intermediate" else reference
    if ref == "rest":
        return F.col("include_intermediates")
    if ref == "low":
        return ~F.col("include_intermediates")
    return F.lit(False)


def _lenient_int(text: str | None) -> int | None:
    try:
        return int(str(text).strip())
    except (TypeError, ValueError):
        return None


def association_lookup(
    results: DataFrame,
    targets: DataFrame,
    score: str,
    reference: str | None,
    division: str | None,
    target_class: str,
) -> DataFrame:
    """Results of one score with target metadata, filtered by class text, group count and reference."""
    rows = with_signed_log_p(results.where(F.col("prs_name") == score), targets)
    pattern = F.concat(F.lit("%"), F.lower(F.trim(F.lit(target_class))), F.lit("%"))
    rows = rows.where(F.like(F.lower(F.coalesce("target_class", F.lit(""))), pattern))
    groups = _lenient_int(division)
    if groups is not None:
        rows = rows.where(F.col("n_groups") == groups)
    rows = rows.where(reference_filter(reference))
    return rows.select(
        F.col("prs_name").alias("GWAS"),
        F.col("target_code").alias("Code"),
        F.lit(reference).cast("string").alias("Reference"),
        F.lit(division).cast("string").alias("Division"),
        "beta",
        "odds_ratio",
        F.col("ci_low").alias("CI_5"),
        F.col("ci_high").alias("CI_95"),
        F.col("p_value").alias("P"),
        F.lit(None).cast("double").alias("R2"),
        "logpxdir",
        "description",
        "domain",
        F.col("target_class").alias("class"),
        F.col("target_type").alias("type"),
    )


def association_table(lookup: DataFrame) -> DataFrame:
    """The downloadable table: P present, effects rounded half-even to 6 places, display text."""
    rows = lookup.where(F.col("P").isNotNull())
    return rows.select(
        "Code",
        "description",
        "class",
        "domain",
        *[round_half_even(F.col(c), 6).alias(c) for c in ("beta", "odds_ratio", "CI_5", "CI_95")],
        "P",
        fixed4(F.col("beta"), "N/A").alias("beta_text"),
        fixed4(F.col("odds_ratio"), "N/A").alias("or_text"),
        fixed4(F.col("CI_5"), "N/A").alias("ci5_text"),
        fixed4(F.col("CI_95"), "N/A").alias("ci95_text"),
        sci2(F.col("P")).alias("p_text"),
    )


def phewas_points(lookup: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Plot data of a lookup: x positions, the false-discovery line, hit flags and the y cap.

    Everything is computed per score (``GWAS``), and a score's rows are one per phenotype, so
    its windows are bounded by the phenotype list, not by the cohort. The per-score cut-off and
    cap are joined back on the score.
    """
    rows = lookup.where(F.col("P").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in ("class", "domain", "logpxdir", "Code")]
    rows = rows.withColumn("x", (F.row_number().over(Window.partitionBy("GWAS").orderBy(*order)) - 1).cast("int"))
    cut = fdr_cutoff(rows.select("GWAS", F.col("P").alias("p_value")), ["GWAS"], alpha).select("GWAS", "cutoff")
    cap = rows.groupBy("GWAS").agg(
        (F.lit(1.2) * F.greatest(F.lit(1.0), F.coalesce(F.percentile(F.abs("logpxdir"), 0.99), F.lit(1.0)))).alias("ycap")
    )
    out = rows.join(cut, "GWAS").join(cap, "GWAS")
    # a cut-off of 0 has no logarithm: no finite point lies above it
    hit = F.coalesce(F.abs("logpxdir") > -F.log10("cutoff"), F.lit(False))
    return out.select("Code", "x", "class", "domain", "logpxdir", "P", "cutoff", hit.alias("hit"), "ycap")


# ---------------------------------------------------------------- jobs over a study folder

LOOKUP_SCORE = "height_ct_v1"
LOOKUP_CLASS = " ICD "
LOOKUP_DIVISION = "10"
LOOKUP_REFERENCE = "low"


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    study = Study(spark, folder)
    return result_rows(study.assoc_result_file), target_rows(study.phenotype_meta, study.phenotype_cell)


def target_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_classes(Inputs(Study(spark, folder)).targets)


def gwas_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return gwas_names(gwas_rows(Study(spark, folder).gwas_source))


def gwas_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for the names 'Type 2 diabetes', 'height_ct_v1', 'type 2 diabetes', 'Unknown trait'."""
    typed = ["Type 2 diabetes", "height_ct_v1", "type 2 diabetes", "Unknown trait"]
    inputs = spark.createDataFrame([(t,) for t in typed], "input string")
    return gwas_code(gwas_rows(Study(spark, folder).gwas_source), inputs)


def score_groups_available(spark: SparkSession, folder: str) -> DataFrame:
    return score_groups(result_rows(Study(spark, folder).assoc_result_file))


def target_code_by_description_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for ('Glycated haemoglobin', 'continuous') and ('no such thing', 'binary')."""
    pairs = spark.createDataFrame(
        [("Glycated haemoglobin", "continuous"), ("no such thing", "binary")], "description string, target_type string"
    )
    return target_code_by_description(Inputs(Study(spark, folder)).targets, pairs)


def target_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return target_types(Inputs(Study(spark, folder)).targets)


def gwas_footer_job(spark: SparkSession, folder: str) -> DataFrame:
    return gwas_footer(gwas_rows(Study(spark, folder).gwas_source))


def target_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_list(Inputs(Study(spark, folder)).targets)


def browse_results(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (rows 41-60) of score cad_cs_v3 with 10 groups, sorted by p-value, run and code."""
    results = result_rows(Study(spark, folder).assoc_result_file)
    sort = [F.col("p_value").asc_nulls_last(), F.col("run_id").asc(), F.col("target_code").asc()]
    return browse(
        results,
        {"prs_name": "cad_cs_v3", "n_groups": 10},
        sort,
        page=2,
        size=20,
        columns=["run_id", "target_code", "p_value", "beta", "odds_ratio"],
    )


def classes_for_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return classes_for_score(*_tables(spark, folder))


def covariate_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return covariate_lists(Inputs(Study(spark, folder)).targets)


def signed_log_p_job(spark: SparkSession, folder: str) -> DataFrame:
    return signed_log_p_table(*_tables(spark, folder))


def significance_cutoffs_job(spark: SparkSession, folder: str) -> DataFrame:
    return significance_cutoffs(*_tables(spark, folder))


def significant_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return significant_hits(*_tables(spark, folder))


def bonferroni_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return bonferroni_classes(*_tables(spark, folder))


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    results, targets = _tables(spark, folder)
    return association_lookup(results, targets, LOOKUP_SCORE, LOOKUP_REFERENCE, LOOKUP_DIVISION, LOOKUP_CLASS)


def association_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Results of height_ct_v1 for classes matching ' ICD ', 10 groups, bottom-group reference."""
    return _lookup(spark, folder)


def association_table_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The association table of the standard lookup, also exported as one ',' CSV sorted by P."""
    table = association_table(_lookup(spark, folder))
    out_dir = out_dir or fresh_store_path(spark, "association_table")
    export_single_csv(table, f"{out_dir}/association_table", ["P", "Code"])
    return table


def phewas_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return phewas_points(_lookup(spark, folder))
