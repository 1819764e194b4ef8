-- uses: row_verdicts
SELECT
    check_name, NOT bool_or(fails) AS passed, count(*) AS total_rows, count(*) FILTER (fails) AS failed_rows,
    NOT bool_or(bool_or(fails)) OVER () AS report_passed
FROM row_verdicts GROUP BY check_name
