-- uses: clean_municipality_results, timed_events
SELECT
    municipality_id, year, literacy_rate, avg_portuguese_score, source, event_id,
    count(line_no) OVER same_key AS batch_rows, count(*) OVER same_key - count(line_no) OVER same_key AS event_rows
FROM (FROM clean_municipality_results UNION ALL BY NAME FROM timed_events)
WINDOW same_key AS (PARTITION BY municipality_id, year)
QUALIFY row_number() OVER (
    same_key ORDER BY line_no NULLS LAST, event_time DESC NULLS LAST, event_id NULLS LAST, sequence_number
) = 1
