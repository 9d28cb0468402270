WITH cells AS (
    SELECT
        'ola_summary' AS report, tenant, frequency, frequency_state,
        unnest(['n_files', 'mean_days', 'median_days', 'met_pct', 'not_met_pct']) AS measure,
        unnest([n_files::DOUBLE, mean_days, median_days, met_pct, not_met_pct]) AS amount
    FROM ola_summary
    UNION ALL
    SELECT
        'frequency_summary', tenant, frequency, NULL,
        unnest(['n_files', 'mean_days', 'median_days']),
        unnest([n_files::DOUBLE, mean_days, median_days])
    FROM frequency_summary
    UNION ALL
    SELECT
        'raw_summary', tenant, frequency, NULL,
        unnest(['mean_days', 'median_days']), unnest([mean_days, median_days])
    FROM raw_summary
    UNION ALL
    SELECT
        'coverage_counts', tenant, NULL, NULL,
        unnest(['distinct_files', 'frequency_unknown', 'turnaround_unknown', 'no_step_log']),
        unnest([distinct_files, frequency_unknown, turnaround_unknown, no_step_log])
    FROM coverage_counts
)
SELECT * FROM cells WHERE amount IS NOT NULL
