SELECT
    count(*) AS total_rows, count(rate) AS checked_rows, count(*) FILTER (rate < 0 OR rate > 100) AS failed_rows,
    min(rate) AS min_value, max(rate) AS max_value, failed_rows = 0 AS passed
FROM (SELECT IF(isnan(literacy_percentage), NULL, literacy_percentage) AS rate FROM measurement_events)
