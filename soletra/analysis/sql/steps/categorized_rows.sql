-- uses: panel
FROM (SELECT municipality_id, literacy_rate, region, state_name, municipality_target_literacy_level FROM panel)
UNPIVOT (category FOR dimension IN (region, state_name, municipality_target_literacy_level))
