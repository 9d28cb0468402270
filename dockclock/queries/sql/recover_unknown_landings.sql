SELECT DISTINCT ON (l.tenant, l.path, l.file_size, l.load_end)
    l.tenant, l.path, l.file_size, l.load_end, i.file_name AS matched_name, i.landed_at,
    -- DuckDB's distance counts bytes, so each character of the two names is first given one byte.
    levenshtein(
        translate(string_split(l.path, '\')[-1], letters, bytes),
        translate(i.file_name, letters, bytes)
    )::INTEGER AS distance
FROM load_landings l
JOIN prepare_inventory i
    ON i.tenant = l.tenant AND i.file_size = l.file_size
    AND i.landed_at BETWEEN l.load_end - INTERVAL 15 DAY AND l.load_end,
LATERAL (
    SELECT
        array_to_string(list_distinct(string_split(l.path || i.file_name, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS bytes
)
WHERE l.landed_at IS NULL AND l.file_size > 0 AND distance <= 10
ORDER BY distance, i.landed_at, i.file_name
