SELECT
    tenant,
    CASE
        WHEN step_schedule IS NOT NULL THEN 'step'
        WHEN job_schedule IS NOT NULL THEN 'job'
        WHEN pattern_schedule IS NOT NULL THEN 'pattern'
        ELSE 'none'
    END AS source,
    count(*) AS n_facts,
    count(*) FILTER (1 < list_unique(list_transform(
        [step_schedule, job_schedule, pattern_schedule], lambda s: lower(rtrim(s, ' '))
    ))) AS n_disputed
FROM detailed_facts
GROUP BY 1, 2
