WITH cited AS (
    SELECT tenant, dataset_id, sum(n)::BIGINT AS n_log_rows
    FROM (
        SELECT tenant, dataset_id, 0 AS n FROM datasets
        UNION ALL SELECT tenant, dataset_id, 0 FROM dataset_details
        UNION ALL SELECT tenant, dataset_id, 1 FROM step_log
        UNION ALL SELECT tenant, dataset_id, 1 FROM job_log
    )
    WHERE dataset_id IS NOT NULL
    GROUP BY 1, 2
), listed AS (
    SELECT
        tenant, dataset_id,
        count(DISTINCT nullif(lower(rtrim(schedule, ' ')), '')) AS n_schedules
    FROM datasets
    GROUP BY 1, 2
), detailed AS (
    SELECT x.tenant, x.dataset_id, count(m.tenant) AS n_maps
    FROM dataset_details x
    LEFT JOIN maps m ON m.tenant = x.tenant AND m.detail_id = x.detail_id AND m.active
    GROUP BY 1, 2
)
SELECT
    tenant, dataset_id,
    CASE
        WHEN n_schedules IS NULL THEN 'not_in_catalog'
        WHEN n_maps IS NULL THEN 'no_detail'
        WHEN n_maps = 0 THEN 'no_active_map'
        WHEN n_schedules = 0 THEN 'no_schedule'
        WHEN n_schedules > 1 THEN 'conflicting_schedules'
    END AS problem,
    n_log_rows
FROM cited
LEFT JOIN listed USING (tenant, dataset_id)
LEFT JOIN detailed USING (tenant, dataset_id)
WHERE problem IS NOT NULL
