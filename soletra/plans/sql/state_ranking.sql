-- uses: panel
SELECT
    *,
    (row_number() OVER (ORDER BY avg_literacy_rate DESC NULLS LAST, state_code, state_name, region))::INTEGER AS rank_no
FROM (
    SELECT year, state_code, state_name, region, avg(literacy_rate) AS avg_literacy_rate
    FROM panel WHERE year = (SELECT max(year) FROM panel) AND state_name IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
