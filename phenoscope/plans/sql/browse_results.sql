-- Page 2 (rows 41 to 60) of score cad_cs_v3 with 10 groups, by p-value, run and code.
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
    QUALIFY row_number() OVER (PARTITION BY run_id, phenotype ORDER BY written_at DESC) = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p_value ASC NULLS LAST, run_id, target_code) AS INTEGER) AS pos,
         run_id, target_code, p_value, beta, odds_ratio
  FROM result_load WHERE prs_name = 'cad_cs_v3' AND n_groups = 10)
WHERE pos BETWEEN 41 AND 60
