-- uses: measure_values
WITH ranges AS (
    SELECT
        column_name, bins, min(value) - 0.5 * (min(value) = max(value))::INTEGER AS lo,
        max(value) + 0.5 * (min(value) = max(value))::INTEGER AS hi
    FROM measure_values
    JOIN (VALUES
        ('literacy_rate', 50), ('avg_portuguese_score', 50), ('municipality_target_base_rate', 40),
        ('municipality_target_participation_rate', 40)
    ) AS drawn (column_name, bins) USING (column_name)
    WHERE value IS NOT NULL GROUP BY column_name, bins
), placed AS (
    SELECT column_name, least(floor((value - lo) / (hi - lo) * bins), bins - 1)::INTEGER AS bin_no, value
    FROM measure_values JOIN ranges USING (column_name)
)
SELECT
    column_name, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge, count(value) AS value_count
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM ranges) LEFT JOIN placed USING (column_name, bin_no)
GROUP BY ALL
