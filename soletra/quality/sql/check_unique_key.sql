SELECT
    municipality_id, year, count(*) AS failed_rows, count(*) - 1 AS extra_rows,
    count(DISTINCT event_id) AS distinct_events
FROM measurement_events GROUP BY ALL HAVING count(*) > 1
