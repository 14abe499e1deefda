"""Each query that SQL can state is compared with its DuckDB SQL on two table folders.

The folders are the 0.01 scale tables and the small folder of odd rows (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from phenoscope.plans import cohort, lookups, percentiles
from tests.compare import assert_same, sql_names, sql_text

QUERIES = {
    "target_classes": lookups.target_classes_job,
    "gwas_names": lookups.gwas_names_job,
    "gwas_code_lookup": lookups.gwas_code_lookup,
    "score_groups_available": lookups.score_groups_available,
    "target_code_by_description": lookups.target_code_by_description_job,
    "target_type_lookup": lookups.target_type_lookup,
    "gwas_footer": lookups.gwas_footer_job,
    "target_list": lookups.target_list_job,
    "browse_results": lookups.browse_results,
    "classes_for_score": lookups.classes_for_score_job,
    "covariate_lists": lookups.covariate_lists_job,
    "signed_log_p": lookups.signed_log_p_job,
    "significance_cutoffs": lookups.significance_cutoffs_job,
    "significant_hits": lookups.significant_hits_job,
    "bonferroni_by_class": lookups.bonferroni_by_class_job,
    "association_lookup": lookups.association_lookup_job,
    "disease_prevalence_build": cohort.disease_prevalence_build,
    "cohort_distribution_build": cohort.cohort_distribution_build,
    "cohort_distribution_lookup": cohort.cohort_distribution_lookup,
    "health_rating_bars": cohort.health_rating_bars_job,
    "sex_share": cohort.sex_share_job,
    "top_disease_prevalence": cohort.top_disease_prevalence,
    "targets_with_prevalence": cohort.targets_with_prevalence_job,
    "target_prevalence_by_sex": cohort.target_prevalence_by_sex,
    "target_options": cohort.target_options_job,
    "score_quantile_groups": percentiles.score_quantile_groups,
    "score_zscores": percentiles.score_zscores,
    "score_moments": percentiles.score_moments,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    if name not in sql_names():
        pytest.skip("no SQL statement of this query")
    assert_same(QUERIES[name](spark, sf001), sf001, sql_text(name))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    if name not in sql_names():
        pytest.skip("no SQL statement of this query")
    assert_same(QUERIES[name](spark, odd_dir), odd_dir, sql_text(name))
