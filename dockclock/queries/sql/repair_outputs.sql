WITH filled AS (
    SELECT c.*, (
        SELECT min(l.path) FROM dedupe_loads l
        WHERE l.tenant = c.tenant
            AND contains(l.path, regexp_extract(c.root_name, '^[^%_\[]*'))
            AND regexp_matches(l.path, w.regex)
    ) AS found
    FROM deepest_chain c
    LEFT JOIN wildcard_regexes w ON w.pattern = c.root_name AND w.any_run = '%'
    WHERE c.out_path IS NULL AND c.function_name IN ('decompress-file', 'copy-file')
)
SELECT * EXCLUDE (found) REPLACE (found AS out_path), found IS NOT NULL AS repaired FROM filled
UNION ALL
SELECT *, false FROM deepest_chain
WHERE out_path IS NOT NULL OR function_name NOT IN ('decompress-file', 'copy-file')
