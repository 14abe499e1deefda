-- Source, population and sample size of each labelled study.
WITH gwas AS (
    SELECT * FROM gwas_source
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY path NULLS FIRST, label NULLS FIRST, n_cases NULLS FIRST,
            n_controls NULLS FIRST, n NULLS FIRST, population NULLS FIRST, sex NULLS FIRST, sampling NULLS FIRST,
            prevalence NULLS FIRST, mean NULLS FIRST, sd NULLS FIRST, source NULLS FIRST, sumstats_source NULLS FIRST,
            prevalence_mean_source NULLS FIRST, comments NULLS FIRST) = 1)
SELECT label, name, source, sumstats_source, prevalence_mean_source, population, n FROM gwas WHERE label IS NOT NULL
