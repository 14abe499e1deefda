-- Distinct manifest rows with whether their file has lines and how many.
WITH lines AS (SELECT source_file, count(*) AS n FROM score_value GROUP BY source_file),
     m AS (SELECT DISTINCT name, path, label, sex FROM score_manifest)
SELECT m.name, m.path, m.label, lower(trim(m.sex)) AS sex_spec,
       l.n IS NOT NULL AS present, coalesce(l.n, 0) AS n_lines
FROM m LEFT JOIN lines AS l ON l.source_file = m.path
