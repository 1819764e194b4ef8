-- uses: panel
SELECT
    has_levels, count(row_no) AS row_count, count(row_no) / (SELECT nullif(count(*), 0) FROM panel) AS share,
    avg(literacy_rate) AS avg_literacy_rate
FROM (SELECT unnest([true, false]) AS has_levels)
LEFT JOIN (SELECT *, list_count(list_value(*COLUMNS('^proficiency'))) > 0 AS has_levels FROM panel) USING (has_levels)
GROUP BY has_levels
