-- uses: timed_events, clean_municipality_directory
SELECT
    event_time::DATE AS event_date, source, count(*) AS event_rows, count(*) FILTER (step = 1) AS unknown_municipality,
    count(*) FILTER (step = 2) AS null_year, count(*) FILTER (step = 3) AS null_rate,
    count(*) FILTER (step = 4) AS rate_out_of_range, count(*) FILTER (step = 5) AS accepted
FROM (
    SELECT
        *,
        list_position(
            [municipality_name IS NULL, year IS NULL, literacy_rate IS NULL, literacy_rate NOT BETWEEN 0 AND 100, true],
            true
        ) AS step
    FROM timed_events LEFT JOIN clean_municipality_directory USING (municipality_id)
)
GROUP BY ALL
