-- uses: bronze_lines=lines_of_all_networks, typed_lines, first_lines
WITH known AS (
    SELECT DISTINCT municipality_id FROM typed_lines WHERE origin = 'directory' AND municipality_id IS NOT NULL
), firsts AS (
    SELECT
        regexp_replace(rede, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS network, municipality_id, year,
        typed_lines.taxa_alfabetizacao AS rate
    FROM typed_lines JOIN known USING (municipality_id) JOIN municipality_results USING (line_no)
    WHERE origin = 'any_network' AND year IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY network, municipality_id, year)
), targets AS (
    SELECT year, list_extract(list_value(*COLUMNS('^meta_alfabetizacao')), greatest(year - 2023, 0)) AS national_target
    FROM first_lines WHERE origin = 'national_targets'
)
SELECT
    own.network, own.year, count(*) AS municipalities, count(*) / (SELECT count(*) FROM known) AS coverage,
    count(earlier.year) AS retained, avg(own.rate) FILTER (own.rate BETWEEN 0 AND 100) AS avg_literacy_rate,
    national_target, avg_literacy_rate - national_target AS gap
FROM firsts AS own
LEFT JOIN firsts AS earlier
    ON earlier.network IS NOT DISTINCT FROM own.network
    AND earlier.municipality_id = own.municipality_id AND earlier.year = own.year - 1
LEFT JOIN targets ON targets.year = own.year
GROUP BY own.network, own.year, national_target
