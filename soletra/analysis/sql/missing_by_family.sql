-- uses: measure_values
SELECT
    family, year, count(*) FILTER (missing = 0) AS complete_rows,
    count(*) FILTER (missing NOT IN (0, 1)) AS partial_rows, count(*) FILTER (missing = 1) AS empty_rows,
    100 * avg(missing) AS null_percent
FROM (
    SELECT
        row_no,
        IF(column_name LIKE 'proficiency%', 'proficiency_levels', split_part(column_name, '_', 1) || '_targets')
            AS family,
        avg((value IS NULL)::INTEGER) AS missing
    FROM measure_values WHERE regexp_matches(column_name, '\d') GROUP BY ALL
)
JOIN panel USING (row_no)
GROUP BY family, year
