-- One current row per participant: latest export, sex normalised, NaN bmi as null.
SELECT participant_id,
       CASE WHEN lower(trim(sex)) IN ('male', 'female') THEN lower(trim(sex)) END AS sex,
       age,
       CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
       self_perceived_hs, assessment_centre, genotype_batch, pc1, pc2, pc3, pc4, updated_at
FROM participant
QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY updated_at DESC) = 1
