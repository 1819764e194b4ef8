-- uses: panel, clean_municipality_directory
WITH known AS (SELECT municipality_id FROM clean_municipality_directory WHERE municipality_id IS NOT NULL)
SELECT
    row_no, municipality_id, year, state_code, literacy_rate,
    municipality_id IS NULL OR year IS NULL OR literacy_rate IS NULL AS not_null,
    count(*) OVER (PARTITION BY municipality_id, year) > 1 AS unique_key,
    (literacy_rate < 0 OR literacy_rate > 100) IS TRUE AS value_range,
    list_contains(
        split('AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '), state_code
    ) IS NOT TRUE AS valid_categories,
    EXISTS (FROM known) AND (municipality_id IN (FROM known)) IS NOT TRUE AS referential_integrity
FROM panel
