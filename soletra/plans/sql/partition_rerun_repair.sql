-- uses: panel
SELECT
    year, state_code, count(*) AS rows_before, count(*) FILTER (latest) AS rows_after,
    rows_after < rows_before AS rewritten, avg(literacy_rate) FILTER (latest) AS avg_rate_after
FROM (SELECT *, row_no = max(row_no) OVER (PARTITION BY year, state_code, municipality_id) AS latest FROM panel)
GROUP BY year, state_code
