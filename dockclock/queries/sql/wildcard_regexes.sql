-- Each step's input name and each catalog pattern as a regular expression.
WITH patterns AS (
    SELECT in_name AS pattern, '%' AS any_run FROM prepare_steps
    UNION
    SELECT lower(rtrim(file_pattern, ' ')), '%*' FROM dataset_details
), tokenised AS (
    SELECT *, regexp_extract_all(pattern, '(?s)\[[^\]]*\]|.') AS tokens FROM patterns
)
SELECT
    pattern, any_run,
    '(?s)' || array_to_string(list_transform(tokens, lambda t:
        CASE
            WHEN contains(any_run, t) THEN '.*'
            WHEN t = '_' THEN '.'
            WHEN length(t) > 1 THEN replace(t, '\', '\\')
            ELSE regexp_escape(t)
        END), '') AS regex
FROM tokenised
WHERE NOT list_contains(tokens, '[')
