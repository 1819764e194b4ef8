-- uses: panel
SELECT
    year, state_code, state_name, region, municipality_id, municipality_name, literacy_rate, avg_portuguese_score,
    source, COLUMNS('^proficiency_level_')
FROM panel
