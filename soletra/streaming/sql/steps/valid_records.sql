-- uses: decoded_records
SELECT sequence_number, arrived_at::DATE AS dt, payload AS document FROM decoded_records WHERE reason IS NULL
