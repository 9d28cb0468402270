-- Each path with every path that one or more steps lead to from it.
WITH RECURSIVE reached AS (
    SELECT tenant, in_path AS origin, out_path AS path
    FROM prepare_steps
    WHERE in_path IS NOT NULL AND out_path IS NOT NULL
    UNION
    SELECT r.tenant, r.origin, s.out_path
    FROM reached r
    JOIN prepare_steps s ON s.tenant = r.tenant AND s.in_path = r.path
    WHERE s.out_path IS NOT NULL
)
SELECT * FROM reached
