-- uses: panel
FROM (SELECT row_no, literacy_rate AS rate, year::DOUBLE AS year, COLUMNS('_(rate|score|ratio|\d{4})$') FROM panel)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, rate))))
