SELECT
    row_no, municipality_id, year, state_code, municipality_name, state_name, region, source,
    municipality_target_literacy_level,
    IF(isnan(COLUMNS('^.*_(rate|score|ratio|\d{4})$')), NULL, COLUMNS('^.*_(rate|score|ratio|\d{4})$')) AS '\0'
FROM literacy_panel
