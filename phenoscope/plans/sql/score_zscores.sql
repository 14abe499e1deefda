-- z of each score over all participants and within each sex.
WITH scored AS (
    SELECT score_name, participant_id, prs FROM (
        SELECT score_name, participant_id, CASE WHEN isnan(prs) THEN NULL ELSE prs END AS prs
        FROM score_value
        QUALIFY row_number() OVER (PARTITION BY score_name, participant_id ORDER BY loaded_at DESC) = 1)
    WHERE prs IS NOT NULL),
 people AS (
    SELECT participant_id, CASE WHEN lower(trim(sex)) IN ('male', 'female') THEN lower(trim(sex)) END AS sex
    FROM participant
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY updated_at DESC) = 1),
 sp AS (SELECT s.*, p.sex FROM scored AS s LEFT JOIN people AS p USING (participant_id)),
 w AS (SELECT *, avg(prs) OVER (PARTITION BY score_name) AS m, stddev_samp(prs) OVER (PARTITION BY score_name) AS s,
              avg(prs) OVER (PARTITION BY score_name, sex) AS ms, stddev_samp(prs) OVER (PARTITION BY score_name, sex) AS ss
       FROM sp)
SELECT score_name, participant_id, sex,
       CASE WHEN s <> 0 THEN (prs - m) / s END AS z_all,
       CASE WHEN sex IS NULL THEN (CASE WHEN s <> 0 THEN (prs - m) / s END) WHEN ss <> 0 THEN (prs - ms) / ss END AS z_sex
FROM w
