-- Results of height_ct_v1 for classes matching ' ICD ', 10 groups, bottom-group reference.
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
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1)
SELECT r.prs_name AS GWAS, r.target_code AS Code, 'low' AS Reference, '10' AS Division, r.beta, r.odds_ratio,
       r.ci_low AS CI_5, r.ci_high AS CI_95, r.p_value AS P, CAST(NULL AS DOUBLE) AS R2, CASE WHEN r.p_value > 0 THEN -log10(r.p_value) * (CASE
           WHEN t.target_type = 'continuous' THEN coalesce(sign(r.beta), 0)
           WHEN t.target_type = 'binary' THEN coalesce(sign(r.odds_ratio - 1), 0)
           ELSE 0 END) END AS logpxdir,
       t.description, t.domain, t.target_class AS class, t.target_type AS type
FROM result_load AS r LEFT JOIN target_load AS t ON t.target_code = r.target_code
WHERE r.prs_name = 'height_ct_v1' AND lower(coalesce(t.target_class, '')) LIKE '%' || lower(trim(' ICD ')) || '%'
  AND r.n_groups = 10 AND NOT r.include_intermediates
