SELECT
    tenant, today AS calendar_date,
    count(*) FILTER (came = today) AS n_arrived,
    count(*) FILTER (went = today) AS n_cleared,
    count(*) FILTER (came <= today AND (went IS NULL OR went > today)) AS n_waiting
FROM (
    SELECT
        tenant,
        arrived_at::DATE AS came,
        if(cleared_at < arrived_at, arrived_at, cleared_at)::DATE AS went,
        unnest(generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS today
    FROM raw_files
)
GROUP BY 1, 2
