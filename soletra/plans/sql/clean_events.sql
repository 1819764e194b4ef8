-- uses: timed_events
SELECT * EXCLUDE (sequence_number) FROM timed_events
