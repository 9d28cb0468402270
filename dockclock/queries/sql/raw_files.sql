-- Each RAW file with its arrival and the first time that its name was loaded or processed.
WITH touched AS (
    SELECT tenant, lower(rtrim(file_name, ' ')) AS name, load_end AS moment FROM load_log
    UNION ALL
    SELECT tenant, in_name, started_at FROM logged_steps WHERE function_name <> 'inventory-ftp'
)
SELECT s.tenant, s.path, min(s.created_at) AS arrived_at, min(t.moment) AS cleared_at
FROM scans s
LEFT JOIN touched t
    ON t.tenant = s.tenant
    AND replace(string_split(t.name, '\')[-1], '_fixed.txt', '')
        = replace(string_split(s.path, '\')[-1], '_fixed.txt', '')
WHERE s.zone_name = 'raw' AND s.path IS NOT NULL AND s.created_at IS NOT NULL
GROUP BY 1, 2
