-- uses: documents=valid_records, json_events
SELECT * FROM json_events
