-- uses: measure_values
SELECT row_no, column_name, value AS number FROM measure_values
UNION ALL BY NAME
FROM (SELECT row_no, COLUMNS('(_id|_code|_name|region|source|_level)$') FROM panel)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
