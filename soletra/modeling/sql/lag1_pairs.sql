-- uses: panel
SELECT
    earlier.row_no AS lag_row_no, later.row_no, municipality_id, earlier.literacy_rate AS lag_rate,
    later.literacy_rate, later.municipality_target_literacy_2024 AS target_2024, later.region, later.state_name,
    earlier.region AS lag_region, earlier.state_name AS lag_state_name
FROM panel AS earlier JOIN panel AS later USING (municipality_id)
WHERE earlier.year = 2023 AND later.year = 2024 AND earlier.literacy_rate + later.literacy_rate IS NOT NULL
