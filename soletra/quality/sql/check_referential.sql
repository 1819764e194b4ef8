-- uses: timed_events, clean_municipality_directory
SELECT municipality_id, count(*) AS failed_rows
FROM timed_events ANTI JOIN clean_municipality_directory USING (municipality_id)
WHERE (SELECT count(municipality_id) FROM clean_municipality_directory) > 0
GROUP BY ALL
