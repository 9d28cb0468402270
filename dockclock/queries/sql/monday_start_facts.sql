-- The detailed facts with their hours when a weekend landing counts from Monday.
SELECT
    *,
    date_diff('hour',
        if(isodow(landed_at) >= 6, date_trunc('week', landed_at) + INTERVAL 7 DAY, landed_at),
        load_end) AS monday_start_hours
FROM detailed_facts
