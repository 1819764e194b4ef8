-- uses: first_lines
SELECT
    municipality_id, year,
    taxa_alfabetizacao AS municipality_target_base_rate,
    percentual_participacao AS municipality_target_participation_rate,
    nivel_alfabetizacao AS municipality_target_literacy_level,
    COLUMNS('meta_alfabetizacao_(\d+)') AS 'municipality_target_literacy_\1'
FROM first_lines WHERE origin = 'targets'
