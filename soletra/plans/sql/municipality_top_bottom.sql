-- uses: panel
SELECT
    side,
    (row_number() OVER (
        PARTITION BY side ORDER BY CASE side WHEN 'top' THEN -literacy_rate ELSE literacy_rate END, row_no
    ))::INTEGER AS rank_no,
    year, municipality_id, municipality_name || ' (' || state_code || ')' AS label, literacy_rate
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM panel)
WHERE year = (SELECT max(year) FROM panel) AND literacy_rate IS NOT NULL
QUALIFY rank_no <= 15
