-- uses: own_year_targets
WITH levels AS (
    SELECT
        'state' AS aggregation_level, year, state_code, state_name, region,
        count(DISTINCT municipality_id) AS municipalities_assessed, avg(literacy_rate) AS mean_rate,
        arg_min(target_state, row_no) AS literacy_target,
        arg_min(state_indicator_literacy_rate, row_no) AS official_state_indicator_rate
    FROM own_year_targets GROUP BY ALL
    UNION ALL
    SELECT
        'national', year, NULL, NULL, NULL, count(DISTINCT municipality_id), avg(literacy_rate),
        arg_min(target_national, row_no), NULL
    FROM own_year_targets GROUP BY year
)
SELECT
    aggregation_level, year, state_code, state_name, region, municipalities_assessed,
    round_even(mean_rate, 2) AS avg_literacy_rate, literacy_target, official_state_indicator_rate,
    round_even(mean_rate - literacy_target, 2) AS gap
FROM levels
