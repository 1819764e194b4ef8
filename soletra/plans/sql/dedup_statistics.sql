-- uses: typed_lines, timed_events
WITH keyed AS (
    SELECT origin AS dataset, municipality_id, year FROM typed_lines
    UNION ALL SELECT 'combined', municipality_id, year FROM typed_lines WHERE origin = 'results'
    UNION ALL SELECT unnest(['events', 'combined']), municipality_id, year FROM timed_events
)
SELECT
    dataset, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(copies) AS rows_after,
    rows_before - rows_after AS rows_removed, coalesce(max(copies), 0) AS largest_group
FROM (SELECT unnest(['directory', 'targets', 'results', 'events', 'combined']) AS dataset)
LEFT JOIN (SELECT dataset, count(*) AS copies FROM keyed GROUP BY dataset, municipality_id, year) USING (dataset)
GROUP BY dataset
