-- Picker labels for Phecodes and ICD_codes targets.
WITH target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1),
 d AS (SELECT DISTINCT target_code, description, target_class FROM target_load WHERE target_class IN ('Phecodes', 'ICD_codes'))
SELECT target_code, target_code || ' - ' || substr(upper(substr(description, 1, 1)) || lower(substr(description, 2)), 1, 25)
       || CASE WHEN length(description) > 30 THEN '...' ELSE '' END || ' (' || target_class || ')' AS label
FROM d
