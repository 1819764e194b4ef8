-- uses: labelled_rows
SELECT
    dimension, category, count(*) AS row_count, sum(label)::BIGINT AS reached, avg(label) AS reached_share,
    avg(1 - label) AS missed_share,
    nullif(corr(literacy_rate, municipality_target_literacy_2024), 'nan'::DOUBLE) AS correlation
FROM (SELECT * REPLACE (year::VARCHAR AS year), 'all' AS "all" FROM labelled_rows)
UNPIVOT (category FOR dimension IN ("all", year, region, state_name))
GROUP BY ALL
