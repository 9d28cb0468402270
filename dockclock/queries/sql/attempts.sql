-- The load attempts that name a file, with its canonical path.
SELECT
    *,
    replace(lower(rtrim(
        CASE
            WHEN length(rtrim(source_file_name, ' ')) > length(rtrim(file_name, ' '))
                THEN source_file_name
            ELSE file_name
        END, ' ')), 'y:\', '\\share\') AS path
FROM load_log
WHERE file_name IS NOT NULL
