-- uses: panel
SELECT
    *,
    list_extract(list_value(*COLUMNS('^municipality_target_literacy_\d+$')), slot) AS target_municipality,
    list_extract(list_value(*COLUMNS('^state_target_literacy_\d+$')), slot) AS target_state,
    list_extract(list_value(*COLUMNS('^national_target_literacy_\d+$')), slot) AS target_national
FROM (SELECT *, greatest(year - 2023, 0) AS slot FROM panel)
