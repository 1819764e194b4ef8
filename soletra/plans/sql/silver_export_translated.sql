-- uses: panel
SELECT
    municipality_id AS id_municipio, year AS ano, state_code AS sigla_uf, municipality_name AS nome_municipio,
    state_name AS nome_uf, region AS regiao, source AS fonte, literacy_rate AS taxa_alfabetizacao,
    avg_portuguese_score AS media_portugues, COLUMNS('proficiency_level_(\d)_ratio') AS 'proporcao_aluno_nivel_\1',
    municipality_target_base_rate AS meta_municipio_taxa_base,
    municipality_target_participation_rate AS meta_municipio_percentual_participacao,
    municipality_target_literacy_level AS meta_municipio_nivel_alfabetizacao,
    COLUMNS('municipality_target_literacy_(\d+)') AS 'meta_municipio_alfabetizacao_\1',
    state_target_base_rate AS meta_uf_taxa_base, state_target_participation_rate AS meta_uf_percentual_participacao,
    COLUMNS('state_target_literacy_(\d+)') AS 'meta_uf_alfabetizacao_\1',
    national_target_base_rate AS meta_nacional_taxa_base,
    national_target_participation_rate AS meta_nacional_percentual_participacao,
    COLUMNS('national_target_literacy_(\d+)') AS 'meta_nacional_alfabetizacao_\1',
    state_indicator_literacy_rate AS taxa_alfabetizacao_uf
FROM panel
