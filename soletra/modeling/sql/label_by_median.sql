-- uses: panel
SELECT *, ((literacy_rate >= threshold) IS TRUE)::INTEGER AS label
FROM (SELECT row_no, municipality_id, year, literacy_rate, median(literacy_rate) OVER () AS threshold FROM panel)
