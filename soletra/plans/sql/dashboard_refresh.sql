-- uses: gold_time_evolution, state_target_gap, state_ranking, panel
SELECT
    CASE aggregation_level WHEN 'state' THEN 'states' ELSE 'national' END AS chart,
    (row_number() OVER (
        PARTITION BY aggregation_level ORDER BY state_code, year, state_name NULLS LAST, region NULLS LAST
    ))::INTEGER AS rank_no,
    state_code AS label, year, avg_literacy_rate AS rate, literacy_target AS target
FROM gold_time_evolution
UNION ALL SELECT 'gap', rank_no, state_code, year, avg_result, avg_target FROM state_target_gap
UNION ALL SELECT 'ranking', rank_no, state_code, year, avg_literacy_rate, NULL FROM state_ranking
UNION ALL SELECT
    side,
    (row_number() OVER (
        PARTITION BY side ORDER BY IF(side = 'top', -literacy_rate, literacy_rate), state_code, municipality_id, label
    ))::INTEGER AS rank_no,
    label, year, literacy_rate, NULL
FROM (SELECT *, municipality_name || ' (' || state_code || ')' AS label, unnest(['top', 'bottom']) AS side FROM panel)
WHERE year = (SELECT max(year) FROM panel) AND literacy_rate IS NOT NULL
QUALIFY rank_no <= 15
