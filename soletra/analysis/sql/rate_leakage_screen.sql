-- uses: measure_values
SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_name))::INTEGER AS rank_no
FROM (
    SELECT
        column_name, count(value + rate) AS pair_count, nullif(corr(rate, value), 'nan'::DOUBLE) AS correlation,
        nullif(regr_slope(rate, value), 'nan'::DOUBLE) AS slope,
        nullif(regr_intercept(rate, value), 'nan'::DOUBLE) AS intercept
    FROM measure_values WHERE column_name NOT IN ('year', 'literacy_rate') GROUP BY column_name
)
