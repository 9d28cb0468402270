WITH RECURSIVE sources AS (
    SELECT d.tenant, d.origin, count(*) AS n_descendants
    FROM descendants d
    ANTI JOIN descendants up ON up.tenant = d.tenant AND up.path = d.origin
    GROUP BY 1, 2
), walks AS (
    SELECT *, origin AS path, 0 AS hops FROM sources
    UNION
    SELECT w.tenant, w.origin, w.n_descendants, s.out_path, w.hops + 1
    FROM walks w
    JOIN prepare_steps s ON s.tenant = w.tenant AND s.in_path = w.path
    WHERE s.out_path IS NOT NULL AND w.hops < w.n_descendants
), shortest AS (
    SELECT tenant, origin, n_descendants, path, min(hops) AS hops
    FROM walks
    WHERE hops > 0
    GROUP BY 1, 2, 3, 4
)
SELECT
    d.tenant, origin AS source_path, n_descendants, max(hops) AS max_hops,
    count(DISTINCT d.path) FILTER (l.path IS NOT NULL) AS n_loaded,
    coalesce(sum(records_written), 0)::BIGINT AS total_records
FROM shortest d
LEFT JOIN dedupe_loads l ON l.tenant = d.tenant AND replace(l.path, '_fixed.txt', '') = d.path
GROUP BY 1, 2, 3
