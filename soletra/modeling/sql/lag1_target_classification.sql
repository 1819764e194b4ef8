-- uses: lag1_pairs, yearly_lines
WITH judged AS (
    SELECT *, 2024 AS year, (literacy_rate >= target_2024) IS TRUE AS truth FROM lag1_pairs
), calls AS (
    SELECT predictor, truth, (intercept + slope * lag_rate >= target_2024) IS TRUE AS guess
    FROM judged JOIN yearly_lines USING (year) WHERE predictor != 'mean'
    UNION ALL SELECT unnest(['always_1', 'always_0']), truth, unnest([true, false]) FROM judged
)
SELECT
    predictor, count(*) FILTER (NOT truth AND NOT guess) AS tn, count(*) FILTER (NOT truth AND guess) AS fp,
    count(*) FILTER (truth AND NOT guess) AS fn, count(*) FILTER (truth AND guess) AS tp,
    avg((truth = guess)::INTEGER) AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM calls GROUP BY predictor
