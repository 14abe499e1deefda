-- Deciles of every score: interpolated edges at (n-1)*i/10 of the sorted values, equal edges merged.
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
 r AS (SELECT score_name, prs, row_number() OVER (PARTITION BY score_name ORDER BY prs) - 1 AS k,
              count(*) OVER (PARTITION BY score_name) AS n FROM scored),
 pos AS (SELECT DISTINCT score_name, n, i, (n - 1) * i / 10.0 AS v FROM r, range(0, 11) AS t(i)),
 e AS (SELECT pos.score_name, CASE WHEN b.prs IS NULL THEN a.prs ELSE a.prs + (b.prs - a.prs) * (pos.v - floor(pos.v)) END AS edge
       FROM pos JOIN r AS a ON a.score_name = pos.score_name AND a.k = floor(pos.v)
       LEFT JOIN r AS b ON b.score_name = pos.score_name AND b.k = floor(pos.v) + 1),
 ed AS (SELECT score_name, list_sort(list(DISTINCT edge)) AS edges FROM e GROUP BY score_name)
SELECT s.score_name, s.participant_id, s.prs,
       CAST(CASE WHEN len(ed.edges) > 1 THEN greatest(len(list_filter(ed.edges, lambda x: x < s.prs)) - 1, 0) END AS INTEGER) AS grp
FROM scored AS s JOIN ed USING (score_name)
