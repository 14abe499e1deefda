-- Totals, files, found, missing, valid and excluded counts of both validations.
WITH lines AS (SELECT source_file, count(*) AS n FROM score_value GROUP BY source_file),
 ms AS (SELECT DISTINCT name, path, label, sex FROM score_manifest),
 sc AS (SELECT ms.path, l.n IS NOT NULL AS present FROM ms LEFT JOIN lines AS l ON l.source_file = ms.path),
 v AS (
    SELECT DISTINCT class_file, variable, participant_id,
           CASE WHEN isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
    FROM phenotype_cell),
 pv AS (SELECT class_file, variable, count(*) FILTER (WHERE value = 1) AS cases FROM v GROUP BY class_file, variable),
 f AS (SELECT DISTINCT class_file FROM phenotype_cell),
 m AS (SELECT DISTINCT variable, description, target_class, class_file, domain, target_type, sex, covariates
       FROM phenotype_meta),
 pc AS (
    SELECT m.class_file, f.class_file IS NOT NULL AS file_exists,
           (f.class_file IS NOT NULL) AND (pv.variable IS NOT NULL)
             AND (lower(trim(m.target_type)) <> 'binary' OR coalesce(pv.cases, 0) >= 10) AS valid
    FROM m
    LEFT JOIN pv ON pv.class_file = m.class_file AND pv.variable = m.variable
    LEFT JOIN f ON f.class_file = m.class_file)
SELECT 'scores' AS subject, count(*) AS n_total, count(DISTINCT path) AS n_files,
       count(*) FILTER (WHERE present) AS n_found, count(*) - count(*) FILTER (WHERE present) AS n_missing,
       count(*) FILTER (WHERE present) AS n_valid, count(*) - count(*) FILTER (WHERE present) AS n_excluded
FROM sc
UNION ALL
SELECT 'phenotypes', count(*), count(DISTINCT class_file),
       count(*) FILTER (WHERE file_exists), count(*) - count(*) FILTER (WHERE file_exists),
       count(*) FILTER (WHERE valid), count(*) - count(*) FILTER (WHERE valid)
FROM pc
