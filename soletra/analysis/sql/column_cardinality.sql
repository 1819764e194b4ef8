-- uses: panel_cells
SELECT
    column_name, count(DISTINCT number) + count(DISTINCT text) AS distinct_values, distinct_values <= 1 AS is_constant,
    CASE distinct_values WHEN 1 THEN max(text) END AS only_text,
    CASE distinct_values WHEN 1 THEN max(number) END AS only_number
FROM panel_cells GROUP BY column_name
