-- uses: decoded_records
SELECT sequence_number, request_id, reason, payload_base64 FROM decoded_records WHERE reason IS NOT NULL
