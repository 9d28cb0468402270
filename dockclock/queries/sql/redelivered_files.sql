SELECT
    tenant, path, created_at,
    row_number() OVER in_order AS delivery_no,
    lag(created_at) OVER in_order AS previous_created_at,
    file_size,
    file_size - lag(file_size) OVER in_order AS size_change
FROM (
    SELECT tenant, path, created_at, max(file_size) AS file_size
    FROM scans
    WHERE zone_name = 'raw' AND path IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW in_order AS (PARTITION BY tenant, path ORDER BY created_at)
QUALIFY delivery_no > 1
