-- The inventory with folded names, canonical paths and landing times.
SELECT
    * REPLACE (
        lower(rtrim(zone_name, ' ')) AS zone_name,
        replace(lower(rtrim(path, ' ')), 'y:\', '\\share\') AS path,
        replace(lower(rtrim(folder, ' ')), 'y:\', '\\share\') AS folder,
        lower(rtrim(file_name, ' ')) AS file_name,
        lower(rtrim(file_ext, ' ')) AS file_ext
    ),
    CASE
        WHEN modified_at < created_at AND date_diff('day', modified_at, created_at) < 5
            THEN modified_at
        ELSE created_at
    END AS landed_at
FROM file_inventory
