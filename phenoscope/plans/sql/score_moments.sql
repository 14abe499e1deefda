-- Count, mean, sample SD, min and max of each score overall and by sex.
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
 sp AS (SELECT s.*, p.sex FROM scored AS s LEFT JOIN people AS p USING (participant_id))
SELECT score_name, 'all' AS grp, count(*) AS n, avg(prs) AS mean, stddev_samp(prs) AS sd, min(prs) AS min, max(prs) AS max FROM sp GROUP BY score_name
UNION ALL
SELECT score_name, sex, count(*), avg(prs), stddev_samp(prs), min(prs), max(prs) FROM sp WHERE sex IS NOT NULL GROUP BY score_name, sex
