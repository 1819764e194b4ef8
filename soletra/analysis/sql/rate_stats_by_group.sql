-- uses: categorized_rows
SELECT
    *, row_number() OVER by_mean <= 5 AS lowest_five,
    row_number() OVER by_mean > count(*) OVER (PARTITION BY dimension) - 5 AS highest_five
FROM (
    SELECT
        dimension, category, count(*) AS value_count, avg(literacy_rate) AS mean, median(literacy_rate) AS median,
        stddev_samp(literacy_rate) AS std, min(literacy_rate) AS min_value, max(literacy_rate) AS max_value
    FROM categorized_rows WHERE literacy_rate IS NOT NULL GROUP BY ALL
)
WINDOW by_mean AS (PARTITION BY dimension ORDER BY mean, category)
