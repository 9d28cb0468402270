SELECT
    tenant, dataset_id,
    replace(lower(rtrim(log_folder || '\' || loaded_file, ' ')), 'y:\', '\\share\') AS path
FROM job_log
JOIN reporting_period ON started_at > first_day - INTERVAL 15 DAY
WHERE lower(rtrim(function_name, ' ')) <> 'ssis package'
