WITH fixed AS (
    SELECT tenant, path, replace(path, '_fixed.txt', '') AS original_path, load_end
    FROM dedupe_loads
    WHERE contains(path, '_fixed.txt')
)
SELECT
    f.tenant, f.path, original_path,
    min(i.landed_at) AS original_landed_at, min(load_end) AS load_end
FROM fixed f
ANTI JOIN prepare_steps s ON s.tenant = f.tenant AND s.out_path = original_path
LEFT JOIN prepare_inventory i ON i.tenant = f.tenant AND i.path = original_path
GROUP BY 1, 2, 3
