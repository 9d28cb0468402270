WITH seen AS (
    SELECT tenant, file_name, file_size, zone_name, min(created_at) AS moment
    FROM scans
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2, 3, 4
), dwells AS (
    SELECT
        tenant, a.zone_name || '_to_' || b.zone_name AS hop,
        date_diff('microsecond', a.moment, b.moment) / 1e6 AS dwell
    FROM seen a
    JOIN seen b USING (tenant, file_name, file_size)
    WHERE hop IN ('ftp_to_raw', 'raw_to_split')
)
SELECT
    tenant, hop, count(*) AS n_files, avg(dwell) AS mean_seconds,
    list_sort(list(dwell))[(50 * n_files + 99) // 100] AS p50_seconds,
    list_sort(list(dwell))[(95 * n_files + 99) // 100] AS p95_seconds
FROM dwells
GROUP BY 1, 2
