-- uses: documents=landed_lines, json_events
SELECT * FROM json_events
