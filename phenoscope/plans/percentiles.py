"""Score distributions and the percentile scan.

* quantile groups, z-scores and moments of every score;
* approximate decile edges for cohorts too large to rank exactly;
* the percentile scan: prevalence (binary phenotypes) or mean (others) per score percentile,
  overall and within each sex, for every score and valid phenotype in one aggregation;
* the prevalence curve of one score and phenotype, smoothed per sex.

Exact quantile groups come from :mod:`phenoscope.operators.quantiles`, which finds the needed
order statistics from per-value counts, so no score or phenotype is sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.functions.columns import sex_label
from phenoscope.operators.quantiles import (
    approx_edges, edges_of_ranks, group_moments, member_ranks, standardise, with_codes,
)
from phenoscope.operators.smoothing import lowess_frame
from phenoscope.plans.scans import ScanInputs
from phenoscope.session import checkpoint_dir, fresh_store_path, job_scope, keep, materialize, stored
from phenoscope.sinks.files import folder_has_data, write_csv
from phenoscope.sinks.store import Store
from phenoscope.sources.clean import participant_clean, scored
from phenoscope.sources.tables import Study

DEFAULT_PERCENTILES = 100
SCORE_GROUPS = 10
# Rank accuracy of the approximate deciles: every edge within N / accuracy of its exact rank.
DECILE_ACCURACY = 10_000

PERCENTILE_COLUMNS = ("prs_name", "prs_column", "target_code", "percentile", "value", "sex", "n")


# ---------------------------------------------------------------- score distributions


def quantile_groups_of_scores(score_value: DataFrame, q: int = SCORE_GROUPS) -> DataFrame:
    """Quantile group of every scored participant within its score."""
    rows = stored(scored(score_value), "scores")  # read three times
    ranks = member_ranks(rows.withColumn("members", F.array(F.lit(0))), "score_name", "prs", [q])
    edges = materialize(edges_of_ranks(ranks, ["score_name"], "prs", q))
    return with_codes(rows, F.broadcast(edges), ["score_name"], "prs", q, "grp").select("score_name", "participant_id", "prs", "grp")


def score_quantile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of every score, with the exact interpolated-edge rule."""
    with job_scope():
        return stored(quantile_groups_of_scores(Study(spark, folder).score_value), "score-groups")


def _scored_people(score_value: DataFrame, participant: DataFrame) -> DataFrame:
    people = participant_clean(participant).select("participant_id", "sex")
    return scored(score_value).join(people, "participant_id", "left")


def score_z(score_value: DataFrame, participant: DataFrame) -> DataFrame:
    """z of each score over all its participants (z_all) and within each sex (z_sex; z_all for unknown sex)."""
    rows = _scored_people(score_value, participant)
    whole = group_moments(rows, ["score_name"], "prs").select(
        "score_name", F.col("mean").alias("_m"), F.col("sd").alias("_s")
    )
    by_sex = group_moments(rows.where(F.col("sex").isNotNull()), ["score_name", "sex"], "prs").select(
        "score_name", "sex", F.col("mean").alias("_ms"), F.col("sd").alias("_ss")
    )
    joined = rows.join(F.broadcast(whole), "score_name").join(F.broadcast(by_sex), ["score_name", "sex"], "left")
    z_all = standardise(F.col("prs"), F.col("_m"), F.col("_s"))
    z_sex = F.when(F.col("sex").isNull(), z_all).otherwise(standardise(F.col("prs"), F.col("_ms"), F.col("_ss")))
    return joined.select("score_name", "participant_id", "sex", z_all.alias("z_all"), z_sex.alias("z_sex"))


def score_zscores(spark: SparkSession, folder: str) -> DataFrame:
    study = Study(spark, folder)
    return score_z(study.score_value, study.participant)


def moments_by_sex(score_value: DataFrame, participant: DataFrame) -> DataFrame:
    """Count, mean, sample SD, min and max of each score over everyone and within each sex."""
    rows = _scored_people(score_value, participant)
    whole = group_moments(rows, ["score_name"], "prs").withColumn("grp", F.lit("all"))
    by_sex = group_moments(rows.where(F.col("sex").isNotNull()), ["score_name", "sex"], "prs").withColumnRenamed(
        "sex", "grp"
    )
    cols = ["score_name", "grp", F.col("n").cast("bigint").alias("n"), "mean", "sd", "min", "max"]
    return whole.select(*cols).unionByName(by_sex.select(*cols))


def score_moments(spark: SparkSession, folder: str) -> DataFrame:
    study = Study(spark, folder)
    return moments_by_sex(study.score_value, study.participant)


def approximate_deciles(score_value: DataFrame, accuracy: int = DECILE_ACCURACY) -> DataFrame:
    """Ten rows per score: approximate decile edges (exact ends) and the rows each decile holds.

    The edges come from a mergeable quantile sketch (one partial aggregate per task, merged per
    score), so no score is sorted; a row's decile is the number of inner edges below its value.
    """
    rows = scored(score_value)
    edges = approx_edges(rows, ["score_name"], "prs", 10, accuracy).select(
        "score_name",
        F.concat(F.array("_min"), F.slice("_approx", 2, 9), F.array("_max")).alias("edges"),
    )
    inner = F.slice("edges", 2, 9)
    coded = rows.join(F.broadcast(edges), "score_name").select(
        "score_name", F.size(F.filter(inner, lambda e: e < F.col("prs"))).alias("decile")
    )
    counts = coded.groupBy("score_name", "decile").agg(F.count(F.lit(1)).alias("n"))
    deciles = edges.select("score_name", "edges", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("decile"))
    out = deciles.join(counts, ["score_name", "decile"], "left")
    return out.select(
        "score_name",
        F.col("decile").cast("int").alias("decile"),
        F.element_at("edges", F.col("decile") + 1).alias("lower"),
        F.element_at("edges", F.col("decile") + 2).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def approx_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate_deciles(Study(spark, folder).score_value)


# ---------------------------------------------------------------- percentile scan


# Score columns, in the order of their numbers.
SCORE_COLUMNS = ("PRS_agg", "PRS_female", "PRS_male")


def column_members(inputs: ScanInputs) -> DataFrame:
    """One row per score and participant, with the numbers of the (phenotype, score column) pairs it is counted in.

    These are PRS_agg (all rows) and, ``beside`` it, PRS_female or PRS_male (rows of that sex) of each phenotype.
    """
    by_sex = F.when(F.col("sex") == "female", 1).when(F.col("sex") == "male", 2).otherwise(0)
    return inputs.joined().together.select(
        F.transform("target_id", lambda t: t * len(SCORE_COLUMNS)).alias("members"),
        F.col("value").alias("amounts"),
        by_sex.alias("beside"),
        F.inline(F.arrays_zip("score_id", "prs")).alias("score_id", "prs"),
    )


def percentile_rows(inputs: ScanInputs, q: int = DEFAULT_PERCENTILES) -> DataFrame:
    """Per (score, score column, target, percentile): prevalence or mean, sex label and row count."""
    return percentile_grid(inputs, [q]).drop("n_groups")


def percentile_grid(inputs: ScanInputs, group_counts: Sequence[int]) -> DataFrame:
    """The percentile rows for each number of groups, which is in ``n_groups``.

    Scores are ranked once, for all phenotypes and numbers of groups, and the sums are taken on the way.
    """
    scores, columns = inputs.scores.select("score_id", "prs_name"), F.array(*[F.lit(c) for c in SCORE_COLUMNS])
    targets = inputs.targets.select("target_id", "target_code", "kind", F.col("sex_spec").alias("_t_spec"))
    found = member_ranks(column_members(inputs).join(F.broadcast(scores), "score_id"), "score_id", "prs", group_counts, amounts=True)
    found = found.withColumn("target_id", F.floor(F.col("member") / len(SCORE_COLUMNS)).cast("int"))
    ranks = found.join(F.broadcast(scores), "score_id").join(F.broadcast(targets), "target_id")
    # a phenotype of one sex is scanned on that sex's score column only
    ranks = ranks.where(F.col("_t_spec").isNull() | (F.col("member") % len(SCORE_COLUMNS) != 0))
    ranks = keep(ranks.withColumn("prs_column", columns[F.col("member") % len(SCORE_COLUMNS)]).drop("member", "score_id", "target_id"))
    keys = ["prs_name", "prs_column", "target_code"]
    bound = None if inputs.models_bound is None else len(SCORE_COLUMNS) * inputs.models_bound
    return reduce(DataFrame.unionByName, [_percentiles(ranks, keys, q, bound) for q in group_counts])


def _percentiles(ranks: DataFrame, keys: list[str], q: int, bound: int | None) -> DataFrame:
    grouped = with_codes(ranks, edges_of_ranks(ranks, keys, "prs", q), keys, "prs", q, "percentile", bound)
    agg = grouped.where(F.col("percentile").isNotNull()).groupBy(*keys, "percentile").agg(
        F.first("kind").alias("kind"),
        F.first("_t_spec").alias("_t_spec"),
        F.coalesce(F.sum("_total"), F.lit(0.0)).alias("_sum"),
        F.sum("_known").alias("_values"),
        F.sum("_c").alias("n"),
    )
    mean = F.when(F.col("_values") > 0, F.col("_sum") / F.col("_values"))
    value = F.when(F.col("kind") == "binary", F.col("_sum") / F.col("n")).otherwise(mean)
    return agg.select(
        F.lit(q).alias("n_groups"),
        "prs_name",
        "prs_column",
        "target_code",
        F.col("percentile").cast("int").alias("percentile"),
        value.alias("value"),
        sex_label(F.col("_t_spec")).alias("sex"),
        F.col("n").cast("bigint").alias("n"),
    )


GRID_GROUPS = (4, 10, 100)


def percentile_scan_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The percentile scan with 4, 10 and 100 groups, each with its group label; tied scores may give fewer groups."""
    with job_scope():
        rows = percentile_grid(ScanInputs.from_study(Study(spark, folder)), GRID_GROUPS)
        plot = Window.partitionBy("n_groups", "prs_name", "target_code")  # at most 3 score columns of 100 rows
        return materialize(rows.withColumn("xlabel", group_label(F.max("percentile").over(plot) + 1)))


def group_label(k: Column) -> Column:
    """Name of the score axis for ``k`` groups."""
    named = F.when(k == 100, F.lit("Percentile")).when(k == 10, F.lit("Decile")).when(k == 4, F.lit("Quartile"))
    return named.otherwise(F.concat(k.cast("string"), F.lit(" risk score groups")))


def _score_names(inputs: ScanInputs) -> list[str]:
    """Present score names (one short row per score of the manifest)."""
    return sorted(r[0] for r in inputs.scores.select("prs_name").collect())


def run_percentile_scan(
    inputs: ScanInputs, out_dir: str, store: Store, q: int = DEFAULT_PERCENTILES, skip_existing: bool = True
) -> None:
    """Scan the scores without finished output, write one ',' CSV folder per score and upsert the store.

    A score whose output folder exists and is non-empty is skipped, so a stopped job resumes
    with the scores it had not finished.
    """
    spark = inputs.scores.sparkSession
    names = _score_names(inputs)
    todo = [s for s in names if not (skip_existing and folder_has_data(spark, f"{out_dir}/prs_name={s}"))]
    if not todo:
        return
    checkpoint_dir(spark)
    rows = percentile_rows(inputs.only_scores(todo), q).checkpoint(eager=True)
    # the store first, the files last: a score counts as done only once its file is written
    store.load("prevalence", rows)
    write_csv(rows, out_dir, partition_by=["prs_name"], mode="append")


def percentile_scan(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Percentile scan of every score and valid phenotype; returns the prevalence store table."""
    root = out_dir or fresh_store_path(spark, "percentile_scan")
    store = Store(spark, f"{root}/store")
    with job_scope():
        run_percentile_scan(ScanInputs.from_study(Study(spark, folder)), f"{root}/percentiles", store)
    return store.read("prevalence").select(*PERCENTILE_COLUMNS)


LOOKUP_SCORE = "height_ct_v1"
LOOKUP_TARGET = "fried_frail"


def prevalence_of(inputs: ScanInputs, score: str, target_code: str) -> DataFrame:
    """Percentile rows of one score and one phenotype, named for plotting, ordered by percentile."""
    narrowed = replace(
        inputs,
        scored=inputs.scored.where(F.col("score_name") == score),
        scores=inputs.scores.where(F.col("prs_name") == score),
        targets=inputs.targets.where(F.col("target_code") == target_code),
    )
    rows = percentile_rows(narrowed)
    return rows.select(
        "prs_name", "prs_column", "target_code", "percentile", "sex", F.col("value").alias("prevalence"), "n"
    ).orderBy("percentile", "prs_column")


def prevalence_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence by percentile of height_ct_v1 and fried_frail."""
    with job_scope():
        return materialize(prevalence_of(ScanInputs.from_study(Study(spark, folder)), LOOKUP_SCORE, LOOKUP_TARGET))


# Group label of each score column on the prevalence plot.
CURVE_GROUPS = {"PRS_agg": "All", "PRS_male": "Male", "PRS_female": "Female"}
LOWESS_FRACTION = 0.3


def prevalence_curve_of(prevalence: DataFrame, frac: float = LOWESS_FRACTION) -> DataFrame:
    """Points and the locally weighted smooth of prevalence over percentile, one curve per sex group."""
    label = F.create_map(*[x for k, v in CURVE_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    pts = prevalence.select(
        F.try_element_at(label, F.col("prs_column")).alias("grp"),
        "percentile",
        "prevalence",
    ).where(F.col("grp").isNotNull() & F.col("prevalence").isNotNull())
    return lowess_frame(pts, ["grp"], "percentile", "prevalence", "smooth", frac).orderBy("grp", "percentile")


def prevalence_curve(spark: SparkSession, folder: str) -> DataFrame:
    return prevalence_curve_of(prevalence_lookup(spark, folder))


def axis_labels(prevalence: DataFrame, targets: DataFrame) -> DataFrame:
    """Axis names of each (score, phenotype) prevalence plot from its group count and phenotype type."""
    k = prevalence.groupBy("prs_name", "target_code").agg((F.max("percentile") + 1).cast("int").alias("k"))
    joined = k.join(F.broadcast(targets.select("target_code", "target_type")), "target_code", "left")
    ylabel = F.when(F.col("target_type") == "continuous", F.lit("Mean value")).otherwise(F.lit("Prevalence"))
    return joined.select("prs_name", "target_code", "k", group_label(F.col("k")).alias("xlabel"), ylabel.alias("ylabel"))


def percentile_axis_labels(spark: SparkSession, folder: str) -> DataFrame:
    with job_scope():
        inputs = ScanInputs.from_study(Study(spark, folder))
        return materialize(axis_labels(percentile_rows(inputs), inputs.targets))
