-- uses: batch_stream_priority_merge, clean_municipality_directory, first_lines
SELECT
    *,
    CASE
        WHEN municipality_name IS NULL THEN 'unknown_municipality'
        WHEN year IS NULL THEN 'null_year'
        WHEN literacy_rate IS NULL THEN 'null_rate'
        WHEN literacy_rate < 0 OR literacy_rate > 100 THEN 'rate_out_of_range'
        WHEN state_code IN (SELECT state_code FROM first_lines WHERE origin = 'states') THEN 'kept'
        ELSE 'invalid_state'
    END AS outcome
FROM batch_stream_priority_merge LEFT JOIN clean_municipality_directory USING (municipality_id)
