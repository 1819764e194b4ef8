-- uses: panel_cells, labelled_rows
SELECT
    column_name, count(DISTINCT (number, text)) AS distinct_values,
    CASE
        WHEN column_name IN ('municipality_id', 'year', 'municipality_name', 'source') THEN 'identifier'
        WHEN column_name IN (
            'literacy_rate', 'avg_portuguese_score', 'municipality_target_base_rate',
            'municipality_target_literacy_level'
        ) THEN 'leakage'
        WHEN count(number) + count(text) = 0 THEN 'all_null'
        WHEN distinct_values = 1 THEN 'constant'
        WHEN column_name != 'state_target_literacy_2024' AND regexp_full_match(
            column_name, '(municipality|state)_target_literacy_\d+|proficiency.*|state_target_base_rate'
        ) THEN 'trajectory'
        ELSE 'usable'
    END AS verdict
FROM panel_cells SEMI JOIN (FROM labelled_rows WHERE year = 2023) USING (row_no)
GROUP BY column_name
