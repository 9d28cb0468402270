WITH pieces AS (
    SELECT
        tenant, today::DATE AS calendar_date,
        greatest(load_start, today) AS begins, least(load_end, today + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *, unnest(range(load_start::DATE::TIMESTAMP, load_end, INTERVAL 1 DAY)) AS today
        FROM (SELECT DISTINCT * FROM load_log WHERE load_end > load_start)
    )
), moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY tenant, calendar_date ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT tenant, calendar_date, unnest([begins, ends]) AS moment FROM pieces)
), busy AS (
    SELECT tenant, calendar_date, moment, next_moment, count(*) AS n_running
    FROM moments
    JOIN pieces USING (tenant, calendar_date)
    WHERE begins <= moment AND moment < ends
    GROUP BY 1, 2, 3, 4
)
SELECT
    tenant, calendar_date, max(n_running) AS peak_loads,
    first(moment ORDER BY n_running DESC, moment) AS peak_at,
    sum(date_diff('microsecond', moment, next_moment)) / 1e6 AS busy_seconds
FROM busy
GROUP BY 1, 2
