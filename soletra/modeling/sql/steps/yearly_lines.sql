-- uses: yearly_pairs
SELECT
    year, pairs, unnest(['mean', 'persistence', 'ols']) AS predictor,
    unnest([mean_y, 0, mean_y - fitted * mean_x]) AS intercept, unnest([0, 1, fitted]) AS slope
FROM (
    SELECT
        year, count(*) AS pairs, avg(x) AS mean_x, avg(y) AS mean_y,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS fitted
    FROM yearly_pairs GROUP BY year
)
