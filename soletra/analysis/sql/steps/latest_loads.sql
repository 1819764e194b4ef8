-- uses: own_year_targets
FROM own_year_targets QUALIFY row_no = max(row_no) OVER (PARTITION BY municipality_id, year)
