-- Classes each score has results in, and the class shown first.
WITH parsed AS (
    SELECT *,
           regexp_extract(file_name, '^(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv$', 1) AS _prs,
           regexp_extract(file_name, '^(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv$', 2) AS _label,
           regexp_extract(file_name, '^(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv$', 3) AS _groups,
           regexp_extract(file_name, '^(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv$', 4) = 'withInter' AS _inter
    FROM assoc_result_file
    WHERE regexp_full_match(file_name, '(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv')),
 runs AS (
    SELECT *, substr(sha1(_prs || '|' || _label || '|' || _groups || '|True|'
                          || CASE WHEN _inter THEN 'True' ELSE 'False' END), 1, 12) AS run_id
    FROM parsed),
 result_load AS (
    SELECT run_id, _prs AS prs_name, phenotype AS target_code, "OR" AS odds_ratio, OR_CI_lower AS ci_low,
           OR_CI_upper AS ci_high, pvalue AS p_value, coef AS beta, SE, CI_lower, CI_upper, n, n_groups,
           coalesce(lower(trim(CAST(include_intermediates AS VARCHAR))), '0') IN ('1', 'true', 't', 'yes') AS include_intermediates,
           covariates, formula, sex_filter
    FROM runs
    WHERE SE IS NULL OR SE < 5
    QUALIFY row_number() OVER (PARTITION BY run_id, phenotype ORDER BY written_at DESC) = 1),
 target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1),
 c AS (SELECT r.prs_name, list_sort(list(DISTINCT t.target_class) FILTER (WHERE t.target_class IS NOT NULL)) AS classes
       FROM result_load AS r LEFT JOIN target_load AS t ON t.target_code = r.target_code GROUP BY r.prs_name)
SELECT prs_name, classes,
       coalesce(list_filter(classes, lambda x: contains(lower(x), 'phecode'))[1],
                list_filter(classes, lambda x: contains(lower(x), 'icd'))[1], classes[1], 'Phecodes') AS default_class
FROM c
