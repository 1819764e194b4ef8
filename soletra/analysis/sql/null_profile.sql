-- uses: panel_cells
SELECT
    column_name, year, count(*) AS total_rows, count(*) - count(number) - count(text) AS null_rows,
    100 * null_rows / total_rows AS null_percent
FROM panel_cells JOIN panel USING (row_no)
WHERE column_name IN (SELECT column_name FROM panel_cells WHERE number IS NULL AND text IS NULL)
GROUP BY column_name, ROLLUP (year)
