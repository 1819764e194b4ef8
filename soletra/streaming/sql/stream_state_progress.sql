-- uses: stream_latest_measurement, clean_municipality_directory, first_lines
SELECT
    state_code, year, count(*) AS municipalities, avg(literacy_rate) AS avg_literacy_rate, literacy_target,
    avg(literacy_rate) - literacy_target AS gap
FROM stream_latest_measurement
JOIN clean_municipality_directory USING (municipality_id)
SEMI JOIN (SELECT state_code FROM first_lines WHERE origin = 'states') USING (state_code)
LEFT JOIN (
    SELECT state_code, year, list_extract(list_value(*COLUMNS('^meta_')), greatest(year - 2023, 0)) AS literacy_target
    FROM first_lines WHERE origin = 'state_targets'
) USING (state_code, year)
WHERE literacy_rate BETWEEN 0 AND 100 AND municipality_name IS NOT NULL
GROUP BY state_code, year, literacy_target
