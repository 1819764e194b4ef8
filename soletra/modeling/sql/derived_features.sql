-- uses: panel
SELECT
    row_no, (list_count(levels) = 9)::INTEGER AS has_all_levels, list_sum(levels[1:4]) AS low_levels_sum,
    list_sum(levels[7:9]) AS high_levels_sum,
    municipality_target_literacy_2024 - state_target_literacy_2024 AS target_difference,
    (municipality_target_literacy_2024 IS NOT NULL)::INTEGER AS has_target_2024,
    list_position(['Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul'], region) AS region_code
FROM (SELECT *, list_value(*COLUMNS('^proficiency')) AS levels FROM panel)
