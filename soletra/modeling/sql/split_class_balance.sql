-- uses: training_split_prepare
WITH sides AS (
    SELECT split, count(*) AS total, count(DISTINCT label) AS labels, count(DISTINCT municipality_id) AS places
    FROM training_split_prepare GROUP BY split
), shared AS (
    SELECT municipality_id FROM training_split_prepare GROUP BY ALL HAVING count(DISTINCT split) = 2
)
SELECT
    split, label, coalesce(n, 0) AS row_count, coalesce(n, 0) / total AS share, total / (labels * n) AS class_weight,
    coalesce(places, 0) AS municipalities, (SELECT count(*) FROM shared) AS shared_municipalities
FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) AS cells (split, label)
LEFT JOIN (SELECT split, label, count(*) AS n FROM training_split_prepare GROUP BY ALL) USING (split, label)
LEFT JOIN sides USING (split)
