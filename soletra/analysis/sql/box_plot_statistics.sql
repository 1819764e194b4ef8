-- uses: measure_values, categorized_rows
WITH boxed AS (
    SELECT column_name, 'all' AS dimension, 'all' AS category, value FROM measure_values
    WHERE regexp_full_match(column_name, 'literacy_rate|avg_portuguese_score|municipality_target_.*_rate|proficiency.*')
    UNION ALL
    SELECT 'literacy_rate', dimension, category, literacy_rate FROM categorized_rows WHERE dimension != 'state_name'
), boxes AS (
    SELECT
        column_name, dimension, category, count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM boxed WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    boxes.*,
    least(min(q1), min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(max(q3), max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN boxed USING (column_name, dimension, category)
GROUP BY ALL
