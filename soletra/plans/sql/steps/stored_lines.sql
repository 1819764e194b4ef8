SELECT 'states' AS origin, sigla AS sigla_uf, line_no FROM state_directory
UNION ALL BY NAME SELECT 'directory' AS origin, * FROM municipality_directory
UNION ALL BY NAME SELECT 'national_targets' AS origin, * FROM national_targets
UNION ALL BY NAME SELECT 'state_targets' AS origin, * FROM state_targets
UNION ALL BY NAME SELECT 'targets' AS origin, * FROM municipality_targets
UNION ALL BY NAME SELECT 'results' AS origin, * FROM municipality_results
UNION ALL BY NAME SELECT 'state_results' AS origin, * FROM state_results
