WITH RECURSIVE neighbours AS (
    SELECT DISTINCT
        tenant, unnest([in_path, out_path]) AS path, unnest([out_path, in_path]) AS other
    FROM logged_steps
    WHERE in_path IS NOT NULL AND out_path IS NOT NULL
), relatives AS (
    SELECT tenant, path, path AS relative FROM neighbours
    UNION
    SELECT r.tenant, r.path, n.other
    FROM relatives r
    JOIN neighbours n ON n.tenant = r.tenant AND n.path = r.relative
)
SELECT
    tenant, path, min(relative) AS family_id, count(*) AS n_paths,
    NOT EXISTS (
        SELECT 1 FROM logged_steps s
        WHERE s.tenant = r.tenant AND s.out_path = r.path AND s.in_path IS NOT NULL
    ) AS is_source
FROM relatives r
GROUP BY tenant, path
