WITH started AS (
    SELECT tenant, path, min(load_start) AS began, date_trunc('month', began)::DATE AS month_start
    FROM attempts
    WHERE load_start IS NOT NULL
    GROUP BY 1, 2
), arrived AS (
    SELECT tenant, path, min(created_at) AS arrival FROM scans GROUP BY 1, 2
)
SELECT
    tenant, month_start, count(*) AS n_files,
    count(*) FILTER (arrival < month_start) AS n_carried_over,
    count(*) FILTER (arrival < month_start - 5) AS n_beyond_lookback,
    count(*) FILTER (began > last_day(month_start)) AS n_after_cutoff
FROM started
LEFT JOIN arrived USING (tenant, path)
GROUP BY 1, 2
