WITH spelled (log_name, tenant, spelling) AS (
    SELECT 'file_inventory', tenant, path FROM file_inventory
    UNION ALL SELECT 'load_log', tenant, file_name FROM load_log
    UNION ALL SELECT 'step_log', tenant, in_folder || '\' || in_name FROM step_log
    UNION ALL SELECT 'job_log', tenant, log_folder || '\' || loaded_file FROM job_log
), compared AS (
    SELECT
        *,
        replace(lower(rtrim(spelling, ' ')), 'y:\', '\\share\') AS path,
        count(DISTINCT spelling) OVER (PARTITION BY log_name, tenant, path) AS n_spellings
    FROM spelled
    WHERE spelling IS NOT NULL
)
SELECT
    log_name, tenant,
    count(*) FILTER (starts_with(lower(spelling), 'y:\')) AS n_drive,
    count(*) FILTER (starts_with(lower(spelling), '\\share\')) AS n_share,
    count(*) - n_drive - n_share AS n_other,
    count(DISTINCT path) AS n_files,
    count(DISTINCT path) FILTER (n_spellings > 1) AS n_ambiguous
FROM compared
GROUP BY 1, 2
