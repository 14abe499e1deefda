"""The tables of the results store: their columns, keys, order and rules.

A table that was never loaded, or only loaded with no rows, still reads with the columns stated here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SEXES = ("male", "female", "both")


@dataclass(frozen=True)
class Table:
    """``order`` names the column whose latest value wins when a load has several rows of one key."""

    columns: str
    key: tuple[str, ...]
    order: str | None = None
    partition_by: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)


RESULTS_STORE = {
    "target": Table(
        "target_code string, description string, target_class string, class_file string, domain string,"
        " target_type string, sex string, covariates string, file_exists boolean",
        ("target_code",),
    ),
    "analysis_run": Table(
        "run_id string, prs_name string, label string, n_groups int, include_intermediates boolean, normalize boolean",
        ("run_id",),
    ),
    "phewas_result": Table(
        "run_id string, prs_name string, target_code string, odds_ratio double, ci_low double, ci_high double,"
        " p_value double, beta double, SE double, CI_lower double, CI_upper double, n bigint, n_groups bigint,"
        " include_intermediates boolean, covariates string, formula string, sex_filter string, written_at timestamp",
        ("run_id", "target_code"),
        order="written_at",
        partition_by=("prs_name",),
    ),
    "prevalence": Table(
        "prs_name string, prs_column string, target_code string, percentile int, value double, sex string, n bigint",
        ("prs_name", "prs_column", "target_code", "percentile"),
        partition_by=("prs_name",),
    ),
    "prs_manifest": Table("prs_name string, path string, label string, sex string, full_path string", ("prs_name",)),
    "gwas_metadata": Table(
        "name string, path string, label string, n_cases bigint, n_controls bigint, n bigint, population string,"
        " sex string, sampling string, prevalence double, mean double, sd double, source string,"
        " sumstats_source string, prevalence_mean_source string, comments string",
        ("name",),
    ),
    "disease_prevalence": Table(
        "target_code string, target_class string, sex string, prevalence double",
        ("target_code", "sex"),
        not_null=("target_code", "target_class", "sex", "prevalence"),
        allowed={"sex": SEXES},
    ),
    "cohort_distribution": Table(
        "target_code string, variable string, category string, sex string, count bigint",
        ("target_code", "variable", "category", "sex"),
        not_null=("target_code", "variable", "category", "sex", "count"),
    ),
}

# Cleaned study tables that jobs and streams keep next to the results.
STUDY_TABLES = {
    "participant": Table(
        "participant_id bigint, sex string, age double, bmi double, self_perceived_hs string, assessment_centre string,"
        " genotype_batch string, pc1 double, pc2 double, pc3 double, pc4 double, updated_at timestamp",
        ("participant_id",),
    ),
    "score": Table(
        "score_name string, participant_id bigint, prs double, loaded_at timestamp",
        ("score_name", "participant_id"),
        order="loaded_at",
    ),
    "phenotype": Table(
        "class_file string, variable string, participant_id bigint, value double",
        ("class_file", "variable", "participant_id"),
    ),
}

TABLES = RESULTS_STORE | STUDY_TABLES
