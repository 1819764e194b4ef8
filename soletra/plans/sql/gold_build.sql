-- uses: gold_target_vs_result, gold_time_evolution
SELECT
    'municipality_indicator' AS table_name, year, state_code, count(*) AS row_count,
    count(literacy_rate) AS rows_with_value
FROM panel GROUP BY ALL
UNION ALL SELECT 'target_vs_result', year, state_code, count(*), count(gap_municipality)
FROM gold_target_vs_result GROUP BY ALL
UNION ALL SELECT 'time_evolution', NULL, NULL, count(*), count(gap) FROM gold_time_evolution
