SELECT
    *,
    row_number() OVER (stratum ORDER BY sha256(path))::INTEGER AS draw_no,
    count(*) OVER stratum AS n_members,
    n_members / least(n_members, 20) AS weight
FROM (
    SELECT DISTINCT tenant, coalesce(landing_source, 'none') AS landing_source, path
    FROM load_landings
)
WINDOW stratum AS (PARTITION BY tenant, landing_source)
QUALIFY draw_no <= 20
