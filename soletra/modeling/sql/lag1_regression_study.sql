-- uses: yearly_lines
SELECT
    predictor, pairs, intercept, slope, avg(abs(y - guess)) AS mae, sqrt(avg((y - guess) ** 2)) AS rmse,
    1 - avg((y - guess) ** 2) / nullif(var_pop(y), 0) AS r2, nullif(corr(guess, y), 'nan'::DOUBLE) AS correlation
FROM (SELECT *, intercept + slope * x AS guess FROM yearly_lines JOIN yearly_pairs USING (year) WHERE year = 2024)
GROUP BY ALL
