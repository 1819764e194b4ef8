-- uses: measure_values
WITH shares AS (
    SELECT
        regexp_extract(column_name, '\d')::INTEGER AS level_no, value, rate,
        rate IS NOT NULL AND count(value) OVER (PARTITION BY row_no) = 9 AS complete
    FROM measure_values WHERE column_name LIKE 'proficiency%'
), related AS (
    SELECT
        level_no, avg(value) AS mean_share, count(*) FILTER (complete) AS complete_rows,
        nullif(corr(value, rate) FILTER (complete), 'nan'::DOUBLE) AS correlation
    FROM shares GROUP BY level_no
)
SELECT
    *,
    correlation IS NOT NULL AND row_number() OVER (ORDER BY correlation NULLS LAST, level_no) = 1 AS most_negative,
    correlation IS NOT NULL AND row_number() OVER (ORDER BY -correlation NULLS LAST, level_no) = 1 AS most_positive
FROM related
