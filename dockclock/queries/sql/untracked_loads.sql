WITH loaded AS (
    SELECT DISTINCT
        tenant, path,
        NOT EXISTS (SELECT 1 FROM scans s WHERE s.tenant = a.tenant AND s.path = a.path)
            AS untracked
    FROM attempts a
)
SELECT
    tenant,
    regexp_extract(path, '(?s)^(.*)\\', 1) AS folder,
    regexp_extract(path, '\.([^.\\]*)$', 1) AS file_ext,
    count(*) AS n_files,
    count(*) FILTER (untracked) AS n_untracked,
    min(path) FILTER (untracked) AS example_path
FROM loaded
GROUP BY 1, 2, 3
HAVING n_untracked > 0
