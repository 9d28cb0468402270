SELECT
    tenant, coalesce(f.landing_source, 'none') AS landing_source, count(*) AS n_facts,
    count(*) FILTER (turnaround_hours IS NULL) AS n_unknown,
    count(*) FILTER (turnaround_hours = 0) AS n_zero,
    count(*) FILTER (turnaround_hours < 0) AS n_negative
FROM detailed_facts f
GROUP BY 1, 2
