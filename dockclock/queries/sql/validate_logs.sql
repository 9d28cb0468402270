WITH logged (log_name, tenant, place, name, began, fn, size, ended) AS (
    SELECT 'file_inventory', tenant, path, path, created_at, '', file_size, NULL FROM file_inventory
    UNION ALL
    SELECT 'load_log', tenant, file_name, file_name, load_start, '', file_size, load_end
    FROM load_log
    UNION ALL
    SELECT 'step_log', tenant, in_folder, in_name, started_at, function_name, in_size, NULL
    FROM step_log
    UNION ALL
    SELECT 'job_log', tenant, log_folder, loaded_file, started_at, function_name, NULL, NULL
    FROM job_log
)
SELECT
    log_name, tenant,
    CASE
        WHEN tenant NOT IN (SELECT tenant FROM tenants) THEN 'unknown_tenant'
        WHEN coalesce(trim(place, ' '), '') = '' OR coalesce(trim(name, ' '), '') = ''
            THEN 'no_path'
        WHEN began IS NULL THEN 'no_time'
        WHEN fn IS NULL THEN 'no_function'
        WHEN size < 0 THEN 'negative_size'
        WHEN ended < began THEN 'ends_before_start'
        ELSE 'ok'
    END AS verdict,
    count(*) AS n_rows
FROM logged
GROUP BY 1, 2, 3
