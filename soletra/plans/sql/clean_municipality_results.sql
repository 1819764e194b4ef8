-- uses: typed_lines
SELECT
    line_no, municipality_id, year, taxa_alfabetizacao AS literacy_rate, media_portugues AS avg_portuguese_score,
    COLUMNS('proporcao_aluno_nivel_(\d)') AS 'proficiency_level_\1_ratio', 'batch' AS source
FROM typed_lines WHERE origin = 'results'
