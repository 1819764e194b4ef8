-- uses: row_verdicts
SELECT
    check_name, (row_number() OVER (PARTITION BY check_name ORDER BY row_no))::INTEGER AS sample_no,
    row_no, municipality_id, year, state_code, literacy_rate
FROM row_verdicts WHERE fails QUALIFY sample_no <= 10
