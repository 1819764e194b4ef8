-- uses: decoded_records
SELECT
    request_id, count(*) AS records_received, count(*) - count(reason) AS records_written, count(reason) AS errors,
    records_written > 0 AS landed
FROM decoded_records GROUP BY request_id
