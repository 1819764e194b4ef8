-- uses: panel
SELECT later.year, earlier.literacy_rate AS x, later.literacy_rate AS y
FROM panel AS earlier
JOIN panel AS later ON later.municipality_id = earlier.municipality_id AND later.year = earlier.year + 1
WHERE x IS NOT NULL AND y IS NOT NULL
