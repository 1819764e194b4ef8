SELECT state_code, count(*) AS failed_rows, count(*) / (SELECT count(*) FROM measurement_events) AS share
FROM measurement_events
WHERE list_contains(
    split('AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '), state_code
) IS NOT TRUE
GROUP BY state_code
