SELECT
    tenant, folder,
    (sum(count(*)) OVER (PARTITION BY tenant))::BIGINT AS tenant_rows,
    count(*) AS estimated_rows
FROM scans
WHERE folder IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * estimated_rows >= tenant_rows
