-- uses: panel
SELECT *, (row_number() OVER (ORDER BY avg_rate DESC NULLS LAST, state_code))::INTEGER AS rank_no
FROM (SELECT state_code, year, avg(literacy_rate) AS avg_rate FROM panel WHERE year = 2024 GROUP BY ALL)
