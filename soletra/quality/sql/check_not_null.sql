SELECT
    unnest(['municipality_id', 'year', 'literacy_percentage', 'any']) AS column_name, total_rows,
    unnest(counts) AS failed_rows, unnest(counts) = 0 AS passed
FROM (
    SELECT
        count(*) AS total_rows,
        [
            count(*) - count(municipality_id), count(*) - count(year), count(*) - count(rate),
            count(*) FILTER (municipality_id IS NULL OR year IS NULL OR rate IS NULL)
        ] AS counts
    FROM (SELECT *, IF(isnan(literacy_percentage), NULL, literacy_percentage) AS rate FROM measurement_events)
)
