SELECT
    t.tenant,
    CASE
        WHEN x.tenant IS NOT NULL THEN 'failed'
        WHEN count(f.tenant) = 0 THEN 'empty'
        ELSE 'done'
    END AS status,
    count(f.tenant) AS n_facts,
    count(*) FILTER (turnaround_hours <> 0) AS n_measured,
    coalesce(sum(turnaround_hours), 0)::BIGINT AS total_hours,
    x.error_text
FROM (SELECT DISTINCT tenant FROM tenants WHERE active) t
LEFT JOIN failed_tenants x ON x.tenant = t.tenant
LEFT JOIN build_facts f ON f.tenant = t.tenant
GROUP BY t.tenant, x.tenant, x.error_text
