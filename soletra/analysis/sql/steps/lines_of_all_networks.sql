-- uses: stored_lines
SELECT * REPLACE (IF(origin = 'results', 'any_network', origin) AS origin) FROM stored_lines
