-- One target per variable: its first metadata row by class, file and description.
WITH t AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1)
SELECT t.*, t.class_file IN (SELECT class_file FROM phenotype_cell) AS file_exists
FROM t
