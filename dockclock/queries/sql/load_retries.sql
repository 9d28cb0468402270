WITH judged AS (
    SELECT
        *,
        load_end IS NULL OR records_written IS NOT DISTINCT FROM 0 AS failed,
        min(load_start) FILTER (failed) OVER (PARTITION BY tenant, path) AS first_failure
    FROM (SELECT DISTINCT * FROM attempts WHERE load_start IS NOT NULL)
)
SELECT
    tenant, path, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed, first_failure,
    min(load_end) FILTER (NOT failed AND load_start > first_failure) AS recovered_at,
    date_diff('microsecond', first_failure, recovered_at) / 1e6 AS recovery_seconds
FROM judged
WHERE first_failure IS NOT NULL
GROUP BY tenant, path, first_failure
