-- Model covariates of each phenotype: age, sex, then its own list, each once at its first place.
WITH target_load AS (
    SELECT variable AS target_code, description, target_class, class_file, domain, target_type, sex, covariates
    FROM phenotype_meta
    QUALIFY row_number() OVER (PARTITION BY variable
                               ORDER BY target_class, class_file, description, domain NULLS FIRST, target_type NULLS FIRST,
                                        sex NULLS FIRST, covariates NULLS FIRST) = 1),
 l AS (SELECT target_code, ['age', 'sex'] || list_filter(list_transform(string_split(coalesce(covariates, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS c FROM target_load)
SELECT target_code, list_filter(c, lambda x, i: list_position(c, x) = i) AS covariates FROM l
