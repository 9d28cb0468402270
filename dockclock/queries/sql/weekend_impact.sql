SELECT
    tenant, isodow(landed_at)::INTEGER AS landing_weekday, count(*) AS n_facts,
    sum(turnaround_hours)::BIGINT AS plain_hours,
    sum(monday_start_hours)::BIGINT AS monday_start_hours,
    sum(len(list_filter(
        range(date_trunc('hour', landed_at), date_trunc('hour', load_end), INTERVAL 1 HOUR),
        lambda h: isodow(h) <= 5)))::BIGINT AS weekday_hours
FROM monday_start_facts
WHERE turnaround_hours > 0
GROUP BY 1, 2
