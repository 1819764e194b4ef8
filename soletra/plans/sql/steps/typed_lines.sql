-- uses: bronze_lines=stored_lines
WITH trimmed AS (
    SELECT
        origin, line_no, nome, nome_uf, nome_regiao, nivel_alfabetizacao,
        regexp_replace(
            COLUMNS(* EXCLUDE (origin, line_no, nome, nome_uf, nome_regiao, nivel_alfabetizacao)),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM bronze_lines
), typed AS (
    SELECT
        origin, line_no, nome, nome_uf, nome_regiao, nivel_alfabetizacao, upper(sigla_uf) AS state_code,
        repeat('0', greatest(7 - length(id_municipio), 0)) || id_municipio AS municipality_id,
        TRY_CAST(regexp_extract(
            COLUMNS('^(ano|taxa_|percentual_|meta_|media_|proporcao_)'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$'
        ) AS DOUBLE)
    FROM trimmed
    WHERE origin NOT IN ('results', 'state_results') OR rede = '3'
)
SELECT *, CASE WHEN ano = floor(ano) THEN TRY_CAST(ano AS INTEGER) END AS year FROM typed
