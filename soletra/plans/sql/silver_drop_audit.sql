-- uses: judged_measurements
SELECT outcome, step_no, count(batch_rows) AS row_count
FROM (VALUES
    ('unknown_municipality', 1), ('null_year', 2), ('null_rate', 3), ('rate_out_of_range', 4), ('invalid_state', 5),
    ('kept', 6)
) AS steps (outcome, step_no)
LEFT JOIN judged_measurements USING (outcome)
GROUP BY ALL
