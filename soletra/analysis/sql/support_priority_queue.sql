-- uses: latest_loads
SELECT
    municipality_id, state_code, literacy_rate, municipality_target_literacy_2024 AS next_target,
    next_target - literacy_rate AS shortfall,
    row_number() OVER (ORDER BY shortfall DESC, municipality_id) AS national_rank,
    row_number() OVER (PARTITION BY state_code ORDER BY shortfall DESC, municipality_id) AS state_rank
FROM latest_loads WHERE year = 2023 AND shortfall IS NOT NULL
