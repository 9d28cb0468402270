SELECT
    a.tenant, a.path, a.load_start, min(a.load_end) AS load_end, max(s.created_at) AS arrived_at,
    date_diff('microsecond', arrived_at, a.load_start) / 1e6 AS wait_seconds,
    date_diff('microsecond', a.load_start, min(a.load_end)) / 1e6 AS run_seconds
FROM attempts a
LEFT JOIN scans s ON s.tenant = a.tenant AND s.path = a.path AND s.created_at <= a.load_start
WHERE a.load_start IS NOT NULL
GROUP BY 1, 2, 3
