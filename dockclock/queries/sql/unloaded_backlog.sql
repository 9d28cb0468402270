SELECT
    tenant, path, arrived_at,
    date_diff('hour', arrived_at, TIMESTAMP '2024-02-01') AS age_hours,
    age_hours >= 144 AS overdue,
    cleared_at
FROM raw_files
WHERE arrived_at < DATE '2024-02-01' AND (cleared_at IS NULL OR cleared_at >= DATE '2024-02-01')
