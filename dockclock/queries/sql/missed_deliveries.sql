WITH allowed (schedule, days) AS (
    VALUES ('daily', 6), ('weekly', 12), ('biweekly', 19), ('monthly', 36)
), scheduled AS (
    SELECT tenant, dataset_id, min(lower(rtrim(d.schedule, ' '))) AS schedule
    FROM datasets d
    WHERE dataset_id IS NOT NULL
    GROUP BY 1, 2
    HAVING count(DISTINCT lower(rtrim(d.schedule, ' '))) = 1
), runs AS (
    SELECT *, lead(last_run) OVER (PARTITION BY tenant, dataset_id ORDER BY last_run) AS next_run
    FROM (
        SELECT DISTINCT tenant, dataset_id, started_at::DATE AS last_run
        FROM job_log
        WHERE started_at < DATE '2024-03-01'
    )
)
SELECT
    tenant, dataset_id, last_run, schedule, next_run,
    (coalesce(next_run, DATE '2024-03-01') - last_run)::INTEGER AS gap_days
FROM scheduled
JOIN allowed USING (schedule)
LEFT JOIN runs USING (tenant, dataset_id)
WHERE last_run IS NULL OR gap_days > days
