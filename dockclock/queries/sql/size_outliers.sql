SELECT
    *,
    median(file_size) OVER grp AS median_size,
    if(file_size * 10 < median_size, 'small', 'large') AS kind
FROM (
    SELECT tenant, folder, file_ext, path, max(file_size) AS file_size
    FROM scans
    WHERE zone_name = 'raw' AND file_size >= 0 AND folder || file_ext || path IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
WINDOW grp AS (PARTITION BY tenant, folder, file_ext)
QUALIFY count(*) OVER grp >= 10 AND (file_size * 10 < median_size OR file_size > 10 * median_size)
