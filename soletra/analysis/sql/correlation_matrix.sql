-- uses: measure_values
WITH main AS (
    FROM measure_values
    WHERE regexp_full_match(column_name, 'literacy_rate|avg_portuguese_score|municipality_.*_(rate|2024)|proficiency.*')
)
SELECT
    a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM main AS a JOIN main AS b USING (row_no)
GROUP BY ALL
