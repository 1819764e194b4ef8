-- uses: judged_measurements, clean_municipality_targets, first_lines
SELECT *
FROM (SELECT * EXCLUDE (event_id, batch_rows, event_rows, outcome) FROM judged_measurements WHERE outcome = 'kept')
LEFT JOIN (
    SELECT municipality_id, year, COLUMNS('proporcao_aluno_nivel_(\d)') AS 'proficiency_level_\1_ratio'
    FROM first_lines WHERE origin = 'results'
) USING (municipality_id, year)
LEFT JOIN clean_municipality_targets USING (municipality_id, year)
LEFT JOIN (
    SELECT
        state_code, year, taxa_alfabetizacao AS state_target_base_rate,
        percentual_participacao AS state_target_participation_rate,
        COLUMNS('meta_alfabetizacao_(\d+)') AS 'state_target_literacy_\1'
    FROM first_lines WHERE origin = 'state_targets'
) USING (state_code, year)
LEFT JOIN (
    SELECT
        year, taxa_alfabetizacao AS national_target_base_rate,
        percentual_participacao AS national_target_participation_rate,
        COLUMNS('meta_alfabetizacao_(\d+)') AS 'national_target_literacy_\1'
    FROM first_lines WHERE origin = 'national_targets'
) USING (year)
LEFT JOIN (
    SELECT state_code, year, taxa_alfabetizacao AS state_indicator_literacy_rate
    FROM first_lines WHERE origin = 'state_results'
) USING (state_code, year)
