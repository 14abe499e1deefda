-- Codes for (description, type) pairs; null when none matches exactly.
WITH target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1),
 pairs AS (SELECT * FROM (VALUES ('Glycated haemoglobin', 'continuous'), ('no such thing', 'binary')) AS p(description, target_type))
SELECT p.description, p.target_type, min(t.target_code) AS target_code
FROM pairs AS p LEFT JOIN target_load AS t ON t.description = p.description AND t.target_type = p.target_type
GROUP BY ALL
