"""Association and percentile scans: every score against every valid phenotype in one plan.

Plan shape. Scores, phenotype values and covariates are brought together once, as one row for each
participant with arrays of scores and values (``participant_rows``). A row for each (score,
phenotype, participant) is only made inside a task, from these arrays, and used up there. Quantile
edges of every (score, phenotype) come from :func:`phenoscope.operators.quantiles.member_ranks`,
the contrast keeps top and bottom groups, and the regressions aggregate all models at once.

Sex filters: a row stays only if the participant's sex equals each of the score's and the
phenotype's sex spec that is 'male' or 'female'.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.functions.columns import covariate_list, sex_label, sex_spec
from phenoscope.functions.stats import Z975, normal_p_udf
from phenoscope.operators.quantiles import edges_of_ranks, fits_broadcast, group_code, member_ranks
from phenoscope.operators.regression import MODEL_KEYS, build_design, fit_logistic, fit_ols, with_design
from phenoscope.plans.inputs import case_table, score_rows, valid_targets
from phenoscope.sources.clean import PARTICIPANT_COLUMNS, participant_clean, participant_values, scored
from phenoscope.session import job_scope, keep, materialize, stored
from phenoscope.sources.tables import Study

BASE_COVARIATES = ("age", "sex")
DEFAULT_GROUPS = 10
PARTICIPANT_COVARIATES = ("age", "sex", "bmi", "assessment_centre")

SCAN_COLUMNS = (
    "prs_name", "target_code", "coef", "se", "ci_lower", "ci_upper", "p_value", "odds_ratio", "or_ci_lower",
    "or_ci_upper", "n", "n_groups", "include_intermediates", "covariates", "sex_filter",
)


@dataclass
class ScanInputs:
    """Cleaned inputs of a scan: scored rows, participants, phenotype values (a row per participant), scores and targets."""

    scored: DataFrame
    people: DataFrame
    values: DataFrame
    scores: DataFrame
    targets: DataFrame
    models_bound: int | None = None
    covariates: tuple[str, ...] = PARTICIPANT_COVARIATES
    together: DataFrame | None = None

    @classmethod
    def from_study(cls, study: Study) -> "ScanInputs":
        variables = numbered(study.phenotype_meta.select("class_file", "variable").distinct(), ["class_file", "variable"], "target_id")
        # cleaning is the dearest pass over the cells: the case rule and the scans read what it wrote
        values = stored(participant_values(study.phenotype_cell, variables), "values")
        n_scores = study.score_manifest.select("name").distinct().count()
        n_targets = study.phenotype_meta.select("variable").distinct().count()
        # one short row per phenotype or score, read by every stage of a scan: written once, with a number for each
        each = values.select(F.inline(F.arrays_zip("target_id", "value")).alias("target_id", "value")).join(F.broadcast(variables), "target_id")
        targets = valid_targets(study.phenotype_meta, None, study.phenotype_cell, per_var=materialize(case_table(each)))
        code = variables.withColumnRenamed("variable", "target_code")
        targets = materialize(targets.join(F.broadcast(code), ["class_file", "target_code"]))
        covariates, unknown = model_covariates(targets)
        if unknown:
            # a model naming a covariate the cohort file lacks cannot be fitted: it yields no row
            used = covariate_list(list(BASE_COVARIATES), F.col("covariates"))
            targets = targets.where(~F.exists(used, lambda c: c.isin(*unknown)))
        return cls(
            scored=scored(study.score_value),
            people=participant_clean(study.participant, covariates),
            values=values,
            scores=numbered(score_rows(study.score_manifest, study.score_value), ["prs_name"], "score_id"),
            targets=targets,
            models_bound=n_scores * n_targets,
            covariates=covariates,
        )

    def only_scores(self, names: Sequence[str] | None) -> "ScanInputs":
        if names is None:
            return self
        keep = list(names)
        return replace(
            self,
            scored=self.scored.where(F.col("score_name").isin(keep)),
            scores=self.scores.where(F.col("prs_name").isin(keep)),
        )

    def joined(self) -> "ScanInputs":
        """With the participants' rows written, for jobs that read them more than once."""
        return self if self.together is not None else replace(self, together=stored(participant_rows(self), "participants"))


def numbered(df: DataFrame, names: Sequence[str], number: str) -> DataFrame:
    """A short table, written, with its rows numbered from 0 by ``names``."""
    return materialize(df.withColumn(number, F.row_number().over(Window.orderBy(*names)) - 1))


def model_covariates(targets: DataFrame) -> tuple[tuple[str, ...], list[str]]:
    """Covariates any model uses (base list first), and the names the cohort file does not hold.

    The lists come from the phenotype metadata, a handful of names, so they are collected.
    """
    used = covariate_list(list(BASE_COVARIATES), F.col("covariates"))
    names = sorted(r[0] for r in targets.select(F.explode(used)).distinct().collect())
    known = [c for c in PARTICIPANT_COLUMNS if c != "updated_at"]
    ordered = [*BASE_COVARIATES, *[c for c in names if c not in BASE_COVARIATES]]
    return tuple(c for c in ordered if c in known), [c for c in names if c not in known]


ANY_SEX = "any"


def target_specs(targets: DataFrame) -> DataFrame:
    """One row: an array that has the sex spec of each target at the place of its number, and nulls between."""
    spec = F.struct("target_id", F.coalesce("sex_spec", F.lit(ANY_SEX)))
    of = targets.agg(F.map_from_entries(F.collect_list(spec)).alias("_of"), F.max("target_id").alias("_last"))
    return of.select(F.transform(F.sequence(F.lit(0), "_last"), lambda i: F.try_element_at("_of", i)).alias("_specs"))


def participant_rows(inputs: ScanInputs) -> DataFrame:
    """One row per participant with a score and a phenotype value: covariates, and both as arrays.

    ``score_id`` goes with ``prs``, ``target_id`` with ``value``; both hold only what the sex filters let pass.
    """
    scores = inputs.scores.select("prs_name", "score_id", sex_spec("sex").alias("_spec"))
    s = inputs.scored.join(F.broadcast(scores), F.col("score_name") == F.col("prs_name"))
    s = s.groupBy("participant_id").agg(F.collect_list(F.struct("score_id", "prs", "_spec")).alias("_s"))
    t = inputs.values.crossJoin(F.broadcast(target_specs(inputs.targets)))
    t = t.select("participant_id", "_specs", F.filter(F.arrays_zip("target_id", "value"), lambda e: F.get("_specs", e["target_id"]).isNotNull()).alias("_t"))
    rows = s.join(t.where(F.size("_t") > 0).drop("_specs"), "participant_id")
    rows = rows.join(inputs.people.select("participant_id", *inputs.covariates), "participant_id", "left")
    rows = rows.crossJoin(F.broadcast(target_specs(inputs.targets)))
    rows = rows.withColumn("_s", F.filter("_s", lambda e: e["_spec"].isNull() | (e["_spec"] == F.col("sex"))))
    rows = rows.withColumn("_t", F.filter("_t", lambda e: F.get("_specs", e["target_id"]).isin(F.lit(ANY_SEX), F.col("sex"))))
    return rows.where((F.size("_s") > 0) & (F.size("_t") > 0)).select(
        "participant_id", *inputs.covariates, "_s.score_id", "_s.prs", "_t.target_id", "_t.value"
    )


def joined_rows(inputs: ScanInputs, keep_null_values: bool = False) -> DataFrame:
    """One row per (score, target, participant) passing both sex filters; null values dropped unless kept."""
    people = participant_rows(inputs) if inputs.together is None else inputs.together
    others = ["participant_id", *[c for c in people.columns if c in inputs.covariates]]
    rows = people.select(*others, "target_id", "value", F.inline(F.arrays_zip("score_id", "prs")).alias("score_id", "prs"))
    scores = inputs.scores.select("score_id", "prs_name")
    rows = rows.join(F.broadcast(scores), "score_id")
    rows = rows.select(*others, "prs_name", "score_id", "prs", F.inline(F.arrays_zip("target_id", "value")).alias("target_id", "value"))
    if not keep_null_values:
        rows = rows.where(F.col("value").isNotNull())
    return rows.join(F.broadcast(inputs.targets.select("target_id", "target_code", "kind")), "target_id")


def model_ranks(inputs: ScanInputs, group_counts: Sequence[int]) -> DataFrame:
    """The scores at the edges of each number of groups, with their ranks, in every model."""
    cells = F.filter(F.arrays_zip("target_id", "value"), lambda c: c["value"].isNotNull())
    rows = inputs.together.select(cells["target_id"].alias("members"), F.inline(F.arrays_zip("score_id", "prs")).alias("score_id", "prs"))
    rows = rows.join(F.broadcast(inputs.scores.select("score_id")), "score_id").where(F.size("members") > 0)
    return member_ranks(rows, "score_id", "prs", group_counts)


def model_edges(inputs: ScanInputs, q: int, ranks: DataFrame | None = None) -> DataFrame:
    """Quantile edges of the score and number of rows ``n`` of every model, one short row each."""
    ranks = model_ranks(inputs, [q]) if ranks is None else ranks
    edges = edges_of_ranks(ranks, ["score_id", "member"], "prs", q)
    return materialize(edges.withColumnRenamed("member", "target_id"))


def with_contrast(rows: DataFrame, include_intermediates: bool) -> DataFrame:
    """Top group 1, bottom group 0; middle groups dropped, or 0 with intermediates on.

    Follows from the inner edges next to the ends, so ``grp`` is only worked out where it is asked for.
    """
    groups = F.size("edges") - 1
    top = (groups == 1) | ((groups > 1) & (F.col("prs") > F.try_element_at("edges", F.greatest(groups, F.lit(1)))))
    if include_intermediates:
        return rows.withColumn("contrast", F.when(top, F.lit(1)).otherwise(F.lit(0)))
    c = F.when(top, F.lit(1)).when(F.col("prs") <= F.try_element_at("edges", F.lit(2)), F.lit(0))
    return rows.withColumn("contrast", c).where(F.col("contrast").isNotNull())


def drop_missing_covariates(rows: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Drop rows with a null in a covariate their phenotype's model uses."""
    cond = F.lit(True)
    for c in covariates:
        cond = cond & ~(F.array_contains("used_covariates", c) & F.col(c).isNull())
    return rows.where(cond)


def model_rows(
    inputs: ScanInputs,
    q: int = DEFAULT_GROUPS,
    include_intermediates: bool = False,
    covariates: bool = True,
    edges: DataFrame | None = None,
) -> DataFrame:
    """The rows every association model is fitted on, with ``grp``, ``contrast`` and ``n``."""
    inputs = inputs.joined()
    edges = model_edges(inputs, q) if edges is None else edges
    small = fits_broadcast(inputs.models_bound, 64 + 8 * (q + 1))
    rows = joined_rows(inputs).join(F.broadcast(edges) if small else edges, ["score_id", "target_id"])
    rows = with_contrast(rows, include_intermediates).withColumn("grp", group_code(F.col("prs"), F.col("edges"))).drop("edges")
    if not covariates:
        return rows
    used = inputs.targets.select("target_id", covariate_list(list(BASE_COVARIATES), F.col("covariates")).alias("used_covariates"))
    return drop_missing_covariates(rows.join(F.broadcast(used), "target_id"), inputs.covariates)


def text_levels(people: DataFrame, covariates: Sequence[str]) -> dict[str, list[str]]:
    """Sorted levels of each text covariate (a short list per covariate, so it is collected)."""
    levels = {}
    for c in covariates:
        if dict(people.dtypes)[c] == "string":
            levels[c] = sorted(r[0] for r in people.where(F.col(c).isNotNull()).select(c).distinct().collect())
    return levels


def _annotate(fitted: DataFrame, rows_meta: DataFrame, q: int, include_intermediates: bool) -> DataFrame:
    return fitted.join(rows_meta, MODEL_KEYS).select(
        *MODEL_KEYS,
        "coef",
        "se",
        "ci_lower",
        "ci_upper",
        "p_value",
        "odds_ratio",
        "or_ci_lower",
        "or_ci_upper",
        F.col("n").cast("bigint").alias("n"),
        F.lit(q).cast("int").alias("n_groups"),
        F.lit(include_intermediates).alias("include_intermediates"),
        "covariates",
        "sex_filter",
    )


def _model_meta(edges: DataFrame, inputs: ScanInputs) -> DataFrame:
    t = inputs.targets.select(
        "target_id",
        "target_code",
        F.concat_ws(",", covariate_list(list(BASE_COVARIATES), F.col("covariates"))).alias("covariates"),
        sex_label("sex").alias("sex_filter"),
    )
    named = edges.select("score_id", "target_id", "n").join(F.broadcast(inputs.scores.select("score_id", "prs_name")), "score_id")
    return named.join(F.broadcast(t), "target_id")


def of_kinds(inputs: ScanInputs, kinds: Sequence[str]) -> ScanInputs:
    """Only targets of kind 'binary', of all others ('continuous'), or of both."""
    wanted = F.lit(False)
    for name, condition in (("binary", F.col("kind") == "binary"), ("continuous", F.col("kind") != "binary")):
        wanted = wanted | condition if name in kinds else wanted
    return replace(inputs, targets=inputs.targets.where(wanted))


def scan(
    inputs: ScanInputs,
    q: int = DEFAULT_GROUPS,
    include_intermediates: bool = False,
    kinds: Sequence[str] = ("binary", "continuous"),
    edges: DataFrame | None = None,
) -> DataFrame:
    """Logistic models for binary phenotypes and least squares for the others, in scan columns."""
    inputs = of_kinds(inputs, kinds).joined()
    edges = model_edges(inputs, q) if edges is None else edges
    design = build_design(inputs.covariates, text_levels(inputs.together, inputs.covariates))
    meta = _model_meta(edges, inputs)
    parts = []
    if "binary" in kinds:
        rows = model_rows(of_kinds(inputs, ["binary"]), q, include_intermediates, edges=edges)
        fitted = fit_logistic(with_design(rows, design), design).select(
            "*",
            F.exp("coef").alias("odds_ratio"),
            F.exp("ci_lower").alias("or_ci_lower"),
            F.exp("ci_upper").alias("or_ci_upper"),
        )
        parts.append(_annotate(fitted, meta, q, include_intermediates))
    if "continuous" in kinds:
        rows = model_rows(of_kinds(inputs, ["continuous"]), q, include_intermediates, edges=edges)
        fitted = fit_ols(with_design(rows, design), design).select(
            "*", *[F.lit(None).cast("double").alias(c) for c in ("odds_ratio", "or_ci_lower", "or_ci_upper")]
        )
        parts.append(_annotate(fitted, meta, q, include_intermediates))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def two_by_two(inputs: ScanInputs, q: int = DEFAULT_GROUPS) -> DataFrame:
    """Covariate-free odds ratio of top versus bottom group for every score and binary phenotype."""
    inputs = replace(inputs, targets=inputs.targets.where("kind = 'binary'"))
    rows = model_rows(inputs, q, False, covariates=False)
    case, top = F.col("value") == 1, F.col("contrast") == 1
    cells = rows.groupBy(*MODEL_KEYS).agg(
        F.count_if(case & top).alias("n_a"),
        F.count_if(~case & top).alias("n_b"),
        F.count_if(case & ~top).alias("n_c"),
        F.count_if(~case & ~top).alias("n_d"),
        F.count_if(~F.col("value").isin(0.0, 1.0)).alias("_bad"),
        F.first("n").alias("n"),
    )
    cells = cells.where(
        (F.col("_bad") == 0) & (F.col("n_a") > 0) & (F.col("n_b") > 0) & (F.col("n_c") > 0) & (F.col("n_d") > 0)
    )
    a, b, c, d = (F.col(x).cast("double") for x in ("n_a", "n_b", "n_c", "n_d"))
    coef = F.log(a * d / (b * c))
    se = F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d)
    out = cells.select(*MODEL_KEYS, "n_a", "n_b", "n_c", "n_d", coef.alias("coef"), se.alias("se"), "n")
    return out.select(
        *MODEL_KEYS,
        *[F.col(x).cast("bigint").alias(x) for x in ("n_a", "n_b", "n_c", "n_d")],
        "coef",
        "se",
        (F.col("coef") - F.lit(Z975) * F.col("se")).alias("ci_lower"),
        (F.col("coef") + F.lit(Z975) * F.col("se")).alias("ci_upper"),
        normal_p_udf(F.col("coef") / F.col("se")).alias("p_value"),
        F.exp("coef").alias("odds_ratio"),
        F.col("n").cast("bigint").alias("n"),
    )


# ---------------------------------------------------------------- jobs over a study folder


def _inputs(spark: SparkSession, folder: str) -> ScanInputs:
    return ScanInputs.from_study(Study(spark, folder))


def association_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows for 10 groups, intermediates off, base covariates age and sex."""
    with job_scope():
        return stored(_model_row_columns(model_rows(_inputs(spark, folder))), "model-rows")


def _model_row_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *MODEL_KEYS,
        "participant_id",
        "value",
        "grp",
        F.col("contrast").cast("int").alias("contrast"),
        F.col("n").cast("bigint").alias("n"),
        *[_or_null(rows, c, t) for c, t in (("age", "double"), ("sex", "string"), ("bmi", "double"))],
        _or_null(rows, "assessment_centre", "string"),
    )


def _or_null(df: DataFrame, name: str, dtype: str) -> F.Column:
    """The column when the rows carry it (a covariate some model uses), else a typed null."""
    return (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)


def association_scan_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """One logistic model per score and binary phenotype."""
    with job_scope():
        return materialize(scan(_inputs(spark, folder), kinds=("binary",)).select(*SCAN_COLUMNS))


def association_scan_linear(spark: SparkSession, folder: str) -> DataFrame:
    """One least-squares model per score and continuous phenotype."""
    with job_scope():
        return materialize(scan(_inputs(spark, folder), kinds=("continuous",)).select(*SCAN_COLUMNS))


def association_two_by_two(spark: SparkSession, folder: str) -> DataFrame:
    with job_scope():
        return materialize(two_by_two(_inputs(spark, folder)))


GRID_GROUPS = (4, 10)


def association_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The scans for 4 and 10 groups, intermediates off and on."""
    cols = [*MODEL_KEYS, "n_groups", "include_intermediates", "coef", "se", "p_value", "odds_ratio", "n"]
    with job_scope():
        inputs = _inputs(spark, folder).joined()
        ranks = stored(model_ranks(inputs, GRID_GROUPS), "ranks")
        parts = []
        for q in GRID_GROUPS:
            edges = model_edges(inputs, q, ranks)
            for inter in (False, True):
                # each setting is written before the next starts, so its model frame can be released
                with job_scope():
                    parts.append(materialize(scan(inputs, q, inter, edges=edges).select(*cols)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
