WITH months AS (
    SELECT
        tenant, lower(coalesce(nullif(f.frequency, ''), 'adhoc')) AS frequency, period_start,
        count(*) AS n_files,
        (sum(turnaround_hours) // count(*) / 24)::DECIMAL(18, 4) AS mean_days,
        (trunc(median(turnaround_hours)) / 24)::DECIMAL(18, 4) AS median_days
    FROM backfill_facts f
    WHERE turnaround_hours <> 0
    GROUP BY 1, 2, 3
)
SELECT
    m.*,
    m.n_files - p.n_files AS files_change,
    (m.median_days - p.median_days)::DECIMAL(18, 4) AS median_change
FROM months m
LEFT JOIN months p
    ON p.tenant = m.tenant AND p.frequency = m.frequency
    AND p.period_start + INTERVAL 1 MONTH = m.period_start
