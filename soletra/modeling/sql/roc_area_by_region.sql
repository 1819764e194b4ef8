-- uses: lag1_pairs
WITH scoped AS (
    SELECT
        unnest(['all', 'region']) AS scope, unnest([NULL, region]) AS region, lag_rate,
        literacy_rate >= target_2024 AS reached
    FROM lag1_pairs WHERE target_2024 IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scoped WHERE scope = 'all' OR region IS NOT NULL
    WINDOW rising AS (PARTITION BY scope, region ORDER BY lag_rate)
)
SELECT
    scope, region, count(*) FILTER (reached) AS positives, count(*) FILTER (NOT reached) AS negatives,
    (sum(mid_rank) FILTER (reached) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY scope, region
