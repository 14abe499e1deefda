-- Source-study metadata, one row per name: repeated rows count once, and of differing rows the
-- first in column order (nulls first).
SELECT name, path, label, n_cases, n_controls, n, population, sex, sampling, prevalence, mean, sd,
       source, sumstats_source, prevalence_mean_source, comments
FROM gwas_source
QUALIFY row_number() OVER (PARTITION BY name ORDER BY path NULLS FIRST, label NULLS FIRST, n_cases NULLS FIRST,
        n_controls NULLS FIRST, n NULLS FIRST, population NULLS FIRST, sex NULLS FIRST, sampling NULLS FIRST,
        prevalence NULLS FIRST, mean NULLS FIRST, sd NULLS FIRST, source NULLS FIRST, sumstats_source NULLS FIRST,
        prevalence_mean_source NULLS FIRST, comments NULLS FIRST) = 1
