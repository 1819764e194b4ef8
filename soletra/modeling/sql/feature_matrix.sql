-- uses: training_split_prepare
WITH numbers AS (
    FROM (SELECT row_no, split, COLUMNS('_target_|region_code')::DOUBLE FROM training_split_prepare)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_no, split))))
), filled AS (
    SELECT row_no, split, feature, coalesce(value, fill) AS value
    FROM numbers JOIN (
        SELECT feature, median(value) AS fill FROM numbers WHERE split = 'train'
        GROUP BY feature HAVING count(DISTINCT [value]) > 1
    ) USING (feature)
), texts AS (
    SELECT *, name || '=' || coalesce(value, 'missing') AS feature
    FROM training_split_prepare UNPIVOT INCLUDE NULLS (value FOR name IN (state_name, region))
)
SELECT row_no, split, feature, (value - mean) / scale AS feature_value
FROM filled JOIN (
    SELECT feature, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS scale
    FROM filled WHERE split = 'train' GROUP BY feature
) USING (feature)
UNION ALL
SELECT row_no, split, feature, 1 FROM texts
WHERE feature IN (SELECT feature FROM texts WHERE split = 'train')
    AND name IN (SELECT name FROM texts WHERE split = 'train' GROUP BY name HAVING count(DISTINCT [value]) > 1)
