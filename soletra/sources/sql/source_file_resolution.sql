WITH stems (table_name, short_stem, export_stem) AS (VALUES
    ('states', 'sigla_uf', 'br_bd_diretorios_brasil_uf'),
    ('municipalities', 'municipios', 'br_bd_diretorios_brasil_municipio'),
    ('national_targets', 'metas_nacionais', 'br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_brasil'),
    ('state_targets', 'metas_uf', 'br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_uf'),
    ('municipality_targets', 'metas_municipio', 'br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_municipio'),
    ('child_literacy_indicator', 'indicador_crianca_alfabetizada', 'br_inep_avaliacao_alfabetizacao_municipio'),
    ('child_literacy_indicator_uf', 'indicador_crianca_alfabetizada_uf', 'br_inep_avaliacao_alfabetizacao_uf')
), matches AS (
    SELECT folder, table_name, file_id, file_name
    FROM download_files
    JOIN stems ON starts_with(file_name, short_stem || '.csv') OR starts_with(file_name, export_stem || '.csv')
    QUALIFY rank() OVER (PARTITION BY folder, table_name ORDER BY starts_with(file_name, short_stem) DESC) = 1
), wanted AS (
    SELECT folder, unnest((SELECT list(table_name) FROM stems)) AS table_name
    FROM (SELECT DISTINCT folder FROM download_files)
)
SELECT
    folder, table_name, table_name != 'child_literacy_indicator_uf' AS is_required, count(file_id) AS candidates,
    first(matches.file_id ORDER BY matches.file_name, matches.file_id) AS file_id, min(file_name) AS file_name
FROM wanted LEFT JOIN matches USING (folder, table_name)
GROUP BY folder, table_name
