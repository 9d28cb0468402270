WITH cells AS (
    SELECT
        'tenant_rollup' AS report, NULL AS tenant, frequency,
        unnest(['weighted_mean_days', 'weighted_median_days', 'ola_days']) AS measure,
        unnest([weighted_mean_days, weighted_median_days, ola_days]) AS amount
    FROM tenant_rollup
    UNION ALL
    SELECT
        'ola_summary', tenant, frequency,
        unnest(['n_files', 'mean_days', 'median_days', 'met_pct', 'not_met_pct']),
        unnest([n_files::DOUBLE, mean_days, median_days, met_pct, not_met_pct])
    FROM ola_summary
    UNION ALL
    SELECT unnest(['pivot_both', 'pivot_mean']), tenant, frequency, 'mean_days', mean_days
    FROM frequency_summary
    UNION ALL
    SELECT unnest(['pivot_both', 'pivot_median']), tenant, frequency, 'median_days', median_days
    FROM frequency_summary
    UNION ALL
    SELECT 'ola', NULL, frequency, 'target_days', target_days FROM ola
)
SELECT report, tenant, lower(rtrim(frequency, ' ')) AS frequency, measure, amount
FROM cells
WHERE amount IS NOT NULL
