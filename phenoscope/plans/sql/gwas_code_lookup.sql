-- Score code of typed display names: smallest name whose label or name equals the input, else the input.
WITH typed AS (SELECT * FROM (VALUES ('Type 2 diabetes'), ('height_ct_v1'), ('type 2 diabetes'), ('Unknown trait')) AS t(input))
SELECT t.input, coalesce(min(g.name), t.input) AS code
FROM typed AS t LEFT JOIN gwas_source AS g ON g.label = t.input OR g.name = t.input
GROUP BY t.input
