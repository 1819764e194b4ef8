-- uses: categorized_rows
SELECT
    dimension, category, count(*) AS row_count, count(DISTINCT municipality_id) AS municipalities,
    count(*) / (SELECT count(*) FROM panel) AS share,
    (row_number() OVER (
        PARTITION BY dimension
        ORDER BY
            CASE dimension WHEN 'region' THEN
                list_position(['Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul'], category)
            END NULLS LAST,
            CASE WHEN dimension IN ('region', 'state_name') THEN count(*) END DESC,
            category
    ))::INTEGER AS rank_no
FROM categorized_rows GROUP BY dimension, category
