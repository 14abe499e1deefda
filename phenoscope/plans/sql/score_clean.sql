-- One current value per (score, participant): latest load, NaN as null.
SELECT score_name, participant_id, CASE WHEN isnan(prs) THEN NULL ELSE prs END AS prs, loaded_at
FROM score_value
QUALIFY row_number() OVER (PARTITION BY score_name, participant_id ORDER BY loaded_at DESC) = 1
