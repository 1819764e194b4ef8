-- uses: first_lines
SELECT municipality_id, nome AS municipality_name, state_code, nome_uf AS state_name, nome_regiao AS region
FROM first_lines WHERE origin = 'directory'
