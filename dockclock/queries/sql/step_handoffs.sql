WITH steps AS (
    SELECT DISTINCT tenant, function_name, in_path, out_path, started_at
    FROM logged_steps
    WHERE function_name <> 'inventory-ftp'
), handoffs AS (
    SELECT DISTINCT ON (s.tenant, s.function_name, s.in_path, s.out_path, s.started_at)
        s.tenant, p.function_name AS from_function, s.function_name AS to_function,
        date_diff('microsecond', p.started_at, s.started_at) / 1e6 AS delay
    FROM steps s
    JOIN steps p ON p.tenant = s.tenant AND p.out_path = s.in_path AND p.started_at < s.started_at
    ORDER BY p.started_at DESC, p.function_name
)
SELECT
    tenant, from_function, to_function,
    count(*) AS n_handoffs, avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM handoffs
GROUP BY 1, 2, 3
