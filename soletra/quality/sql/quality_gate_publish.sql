-- uses: judged_panel, failure_counts
SELECT
    *, CASE failed_checks WHEN '' THEN 'PASSED' ELSE 'FAILED' END AS status,
    CASE failed_checks WHEN '' THEN total_rows ELSE 0 END AS rows_published
FROM (
    SELECT
        'as_stored' AS load_name, coalesce(max(total_rows), 0) AS total_rows,
        coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '') AS failed_checks
    FROM failure_counts
    UNION ALL
    SELECT 'repaired', count(DISTINCT (municipality_id, year)), ''
    FROM judged_panel WHERE NOT (not_null OR value_range OR valid_categories OR referential_integrity)
)
