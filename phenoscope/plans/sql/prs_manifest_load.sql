-- One row per present score name: the first present manifest row by path.
SELECT name AS prs_name, path, label, sex, 'scores_root/' || path AS full_path
FROM (SELECT DISTINCT name, path, label, sex FROM score_manifest
      WHERE path IN (SELECT source_file FROM score_value))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY path, label, sex) = 1
