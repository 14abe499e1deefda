"""Cohort tables: disease prevalence by sex and participant counts by age band, health rating and gender.

Both builds aggregate per sex first and derive the 'both' rows by adding the per-sex partial
sums (null sex included), so participant rows are read once and never duplicated per sex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.functions.columns import fixed4, kind, round_half_even
from phenoscope.plans.inputs import target_rows
from phenoscope.session import fresh_store_path
from phenoscope.sinks.schema import SEXES
from phenoscope.sinks.store import Store
from phenoscope.sources.clean import participant_clean, phenotype_clean
from phenoscope.sources.tables import Study

# Variables a cohort distribution can be asked for.
DISTRIBUTION_VARIABLES = ("age", "bmi", "self_perceived_hs", "gender")
# Display order of self-rated health categories (exact text).
HEALTH_ORDER = ("Very Bad", "Bad", "Fair", "Good", "Very good", "DK/NO")


def binary_targets(targets: DataFrame) -> DataFrame:
    return targets.where(kind("target_type") == "binary").select("target_code", "target_class", "class_file")


def target_values(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Phenotype values of each target (its variable in its class file)."""
    t = targets.select("target_code", "target_class", F.col("target_code").alias("variable"), "class_file")
    return values.join(F.broadcast(t), ["class_file", "variable"])


def disease_prevalence(values: DataFrame, targets: DataFrame, people: DataFrame) -> DataFrame:
    """Prevalence = sum / count of non-null values per binary target and sex ('both' = everyone)."""
    rows = target_values(values.where(F.col("value").isNotNull()), binary_targets(targets))
    rows = rows.join(people.select("participant_id", "sex"), "participant_id")
    per_sex = rows.groupBy("target_code", "target_class", "sex").agg(
        F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    both = per_sex.groupBy("target_code", "target_class").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    sexes = per_sex.where(F.col("sex").isNotNull()).unionByName(both.withColumn("sex", F.lit("both")))
    return sexes.where(F.col("_n") > 0).select(
        "target_code", "target_class", "sex", (F.col("_s") / F.col("_n")).alias("prevalence")
    )


def _members(values: DataFrame, targets: DataFrame, people: DataFrame) -> DataFrame:
    """(target_code, participant) pairs: everyone as 'all', and the cases of each binary target."""
    cases = target_values(values.where(F.col("value") == 1), binary_targets(targets)).select(
        "target_code", "participant_id"
    )
    cohort = people.select(F.lit("all").alias("target_code"), "participant_id")
    return cohort.unionByName(cases.join(people.select("participant_id"), "participant_id", "left_semi"))


def cohort_distribution(values: DataFrame, targets: DataFrame, people: DataFrame) -> DataFrame:
    """Participant counts by age band and health rating (per sex and 'both') and by gender."""
    members = _members(values, targets, people).join(
        people.select("participant_id", "sex", "age", "self_perceived_hs"), "participant_id"
    )
    band = F.concat((F.floor(F.col("age") / 10) * 10).cast("int").cast("string"), F.lit("+"))
    sex_up = F.upper("sex")
    parts = []
    for variable, category in (("age", band), ("self_perceived_hs", F.col("self_perceived_hs"))):
        per_sex = (
            members.select("target_code", category.alias("category"), sex_up.alias("sex"))
            .where(F.col("category").isNotNull())
            .groupBy("target_code", "category", "sex")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        both = per_sex.groupBy("target_code", "category").agg(F.sum("count").alias("count"))
        parts.append(per_sex.where(F.col("sex").isNotNull()).withColumn("variable", F.lit(variable)))
        parts.append(both.withColumn("sex", F.lit("both")).withColumn("variable", F.lit(variable)))
    gender = (
        members.where(F.col("sex").isNotNull())
        .groupBy("target_code", sex_up.alias("sex"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("target_code", F.col("sex").alias("category"), "sex", "count", F.lit("gender").alias("variable"))
    )
    parts.append(gender)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("count") > 0).select(
        "target_code", "variable", "category", "sex", F.col("count").cast("bigint").alias("count")
    )


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    study = Study(spark, folder)
    return (
        phenotype_clean(study.phenotype_cell),
        target_rows(study.phenotype_meta, study.phenotype_cell),
        participant_clean(study.participant),
    )


def disease_prevalence_build(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Build disease prevalence, check its constraints and upsert it by (target_code, sex)."""
    dp = disease_prevalence(*_inputs(spark, folder))
    store = store or Store(spark, fresh_store_path(spark, "disease_prevalence_build"))
    store.load("disease_prevalence", dp)
    return store.read("disease_prevalence").select("target_code", "target_class", "sex", "prevalence")


def cohort_distribution_build(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Build the cohort distribution, fail on nulls and upsert it by its four key columns."""
    cd = cohort_distribution(*_inputs(spark, folder))
    store = store or Store(spark, fresh_store_path(spark, "cohort_distribution_build"))
    store.load("cohort_distribution", cd)
    return store.read("cohort_distribution").select("target_code", "variable", "category", "sex", "count")


# ---------------------------------------------------------------- lookups over the two tables


def distribution_of(dist: DataFrame, target_code: str, variable: str) -> DataFrame:
    """Rows of one target (or 'all') and one allowed variable; other variables give no rows."""
    if variable not in DISTRIBUTION_VARIABLES:
        return dist.where(F.lit(False)).select(F.lit("").alias("asked"), "category", "sex", "count")
    rows = dist.where((F.col("target_code") == target_code) & (F.col("variable") == variable))
    return rows.select(F.lit(f"{target_code}|{variable}").alias("asked"), "category", "sex", "count").orderBy(
        "category", "sex"
    )


def health_rating_bars(dist: DataFrame, target_code: str) -> DataFrame:
    """Self-rated health bars of a target by sex, in the fixed category order; other categories dropped."""
    order = F.create_map(*[x for i, c in enumerate(HEALTH_ORDER, 1) for x in (F.lit(c), F.lit(i))])
    rows = dist.where((F.col("target_code") == target_code) & (F.col("variable") == "self_perceived_hs"))
    rows = rows.select("category", "sex", F.try_element_at(order, F.col("category")).cast("int").alias("ord"), "count")
    return rows.where(F.col("ord").isNotNull()).orderBy("ord", "sex")


def sex_share(dist: DataFrame) -> DataFrame:
    """Percent of men and women among everyone of each target's gender rows, one decimal, halves to even."""
    g = dist.where(F.col("variable") == "gender").groupBy("target_code").agg(
        F.sum("count").alias("_total"),
        F.sum(F.when(F.col("sex") == "MALE", F.col("count"))).alias("_m"),
        F.sum(F.when(F.col("sex") == "FEMALE", F.col("count"))).alias("_f"),
    )
    return g.select("target_code", _percent("_m").alias("male_pct"), _percent("_f").alias("female_pct"))


def _percent(count_col: str) -> F.Column:
    return F.coalesce(round_half_even(F.col(count_col) * 100.0 / F.col("_total"), 1), F.lit(0.0))


def top_prevalence(dp: DataFrame, targets: DataFrame, target_class: str, sex: str, n: object = 25) -> DataFrame:
    """The ``n`` most prevalent diseases of a class for one sex (a bad n means 25)."""
    try:
        k = int(n)
        if k <= 0:
            k = 25
    except (TypeError, ValueError):
        k = 25
    rows = dp.where((F.col("sex") == sex.lower()) & (F.col("target_class") == target_class))
    rows = rows.join(F.broadcast(targets.select("target_code", "description")), "target_code", "left")
    top = rows.orderBy(F.col("prevalence").desc(), F.col("target_code").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("prevalence").desc(), F.col("target_code").asc())).cast("int")
    )
    return ranked.select("rank", "target_code", "description", "prevalence")


def targets_with_prevalence(targets: DataFrame, dp: DataFrame) -> DataFrame:
    """Every target with its prevalence among men, women and everyone side by side."""
    wide = dp.groupBy("target_code").pivot("sex", list(SEXES)).agg(F.first("prevalence"))
    out = targets.select("target_code", "description", "target_class", "domain", "target_type").join(
        wide, "target_code", "left"
    )
    return out.select(
        "target_code",
        "description",
        "target_class",
        "domain",
        "target_type",
        F.col("male").alias("prevalence_male"),
        F.col("female").alias("prevalence_female"),
        F.col("both").alias("prevalence_both"),
        fixed4(F.col("both")).alias("text_both"),
    )


def prevalence_by_sex(dp: DataFrame, target_code: str) -> DataFrame:
    """Rows 'All', 'Males', 'Females' of one target's prevalence, with four-decimal text."""
    label = F.create_map(F.lit("both"), F.lit("All"), F.lit("male"), F.lit("Males"), F.lit("female"), F.lit("Females"))
    rows = dp.where((F.col("target_code") == target_code) & F.col("sex").isin(*SEXES))
    return rows.select(F.try_element_at(label, F.col("sex")).alias("grp"), "prevalence", fixed4(F.col("prevalence")).alias("text"))


def target_options(targets: DataFrame) -> DataFrame:
    """Picker labels for Phecodes and ICD_codes targets: code - shortened capitalised description (class)."""
    rows = targets.where(F.col("target_class").isin("Phecodes", "ICD_codes")).select(
        "target_code", "description", "target_class"
    ).distinct()
    d = F.col("description")
    cap = F.concat(F.upper(F.substring(d, 1, 1)), F.lower(F.substring(d, 2, F.length(d))))
    label = F.concat(
        F.col("target_code"),
        F.lit(" - "),
        F.substring(cap, 1, 25),
        F.when(F.length(d) > 30, F.lit("...")).otherwise(F.lit("")),
        F.lit(" ("),
        F.col("target_class"),
        F.lit(")"),
    )
    return rows.select("target_code", label.alias("label")).orderBy("target_code")


# ---------------------------------------------------------------- jobs over a study folder


def _dp(spark: SparkSession, folder: str) -> DataFrame:
    return disease_prevalence(*_inputs(spark, folder))


def _cd(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_distribution(*_inputs(spark, folder))


def cohort_distribution_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distributions asked as (all, age), (E66, self_perceived_hs) and (all, height)."""
    cd = _cd(spark, folder)
    asks = [("all", "age"), ("E66", "self_perceived_hs"), ("all", "height")]
    out = distribution_of(cd, *asks[0])
    for a in asks[1:]:
        out = out.unionByName(distribution_of(cd, *a))
    return out


def health_rating_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Self-rated health bars of fried_frail cases."""
    return health_rating_bars(_cd(spark, folder), "fried_frail")


def sex_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return sex_share(_cd(spark, folder))


def top_disease_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 Phecodes by prevalence among women."""
    study = Study(spark, folder)
    return top_prevalence(_dp(spark, folder), target_rows(study.phenotype_meta, study.phenotype_cell), "Phecodes", "Female", 25)


def targets_with_prevalence_job(spark: SparkSession, folder: str) -> DataFrame:
    study = Study(spark, folder)
    return targets_with_prevalence(target_rows(study.phenotype_meta, study.phenotype_cell), _dp(spark, folder))


def target_prevalence_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence of E66 among everyone, men and women."""
    return prevalence_by_sex(_dp(spark, folder), "E66")


def target_options_job(spark: SparkSession, folder: str) -> DataFrame:
    study = Study(spark, folder)
    return target_options(target_rows(study.phenotype_meta, study.phenotype_cell))
