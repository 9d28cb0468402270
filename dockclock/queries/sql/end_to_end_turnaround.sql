WITH own AS (
    SELECT
        tenant, path, min(load_end) AS load_end,
        unnest([path, replace(path, '_fixed.txt', '')]) AS origin
    FROM dedupe_loads
    GROUP BY tenant, path
), origins AS (
    SELECT * FROM own
    UNION
    SELECT o.tenant, o.path, o.load_end, d.origin
    FROM own o
    JOIN descendants d ON d.tenant = o.tenant AND d.path = o.origin
)
SELECT
    o.tenant, o.path, o.load_end, count(DISTINCT origin) AS n_origins,
    first(i.path ORDER BY i.landed_at NULLS LAST, i.path) AS first_path,
    min(i.landed_at) AS first_landed_at,
    date_diff('hour', first_landed_at, o.load_end) AS turnaround_hours
FROM origins o
LEFT JOIN prepare_inventory i ON i.tenant = o.tenant AND i.path = o.origin
GROUP BY 1, 2, 3
