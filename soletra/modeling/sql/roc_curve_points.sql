-- uses: lag1_pairs
SELECT DISTINCT
    lag_rate AS threshold, count(*) FILTER (reached) OVER falling AS true_positives,
    count(*) FILTER (NOT reached) OVER falling AS false_positives,
    true_positives / nullif(count(*) FILTER (reached) OVER (), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT reached) OVER (), 0) AS fpr
FROM (SELECT lag_rate, literacy_rate >= target_2024 AS reached FROM lag1_pairs WHERE target_2024 IS NOT NULL)
WINDOW falling AS (ORDER BY lag_rate DESC)
