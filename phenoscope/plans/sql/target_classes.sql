-- Distinct non-blank phenotype classes as stored.
WITH target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1)
SELECT DISTINCT target_class FROM target_load WHERE target_class IS NOT NULL AND trim(target_class) <> ''
