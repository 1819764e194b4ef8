-- uses: timed_events
SELECT municipality_id, year, event_id, literacy_rate, source, event_time
FROM timed_events WHERE municipality_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY municipality_id, year ORDER BY event_time DESC NULLS LAST, event_id) = 1
