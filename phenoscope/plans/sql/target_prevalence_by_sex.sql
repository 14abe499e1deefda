-- Prevalence of E66 among everyone, men and women.
WITH target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1),
 people AS (
    SELECT participant_id, CASE WHEN lower(trim(sex)) IN ('male', 'female') THEN lower(trim(sex)) END AS sex,
           age, self_perceived_hs
    FROM participant
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY updated_at DESC) = 1),
 vals AS (
    SELECT DISTINCT class_file, variable, participant_id,
           CASE WHEN isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
    FROM phenotype_cell),
 binary_targets AS (SELECT * FROM target_load WHERE lower(trim(target_type)) = 'binary'),
 tv AS (SELECT b.target_code, b.target_class, p.sex, v.value
        FROM binary_targets AS b JOIN vals AS v ON v.class_file = b.class_file AND v.variable = b.target_code
        JOIN people AS p ON p.participant_id = v.participant_id
        WHERE v.value IS NOT NULL),
 dp AS (SELECT target_code, target_class, sex, sum(value) / count(*) AS prevalence FROM tv WHERE sex IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT target_code, target_class, 'both', sum(value) / count(*) FROM tv GROUP BY ALL)
SELECT CASE sex WHEN 'both' THEN 'All' WHEN 'male' THEN 'Males' ELSE 'Females' END AS grp, prevalence, printf('%.4f', prevalence) AS text
FROM dp WHERE target_code = 'E66'
