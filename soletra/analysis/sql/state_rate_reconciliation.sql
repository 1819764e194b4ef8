-- uses: judged_measurements, first_lines
SELECT
    state_code, year, coalesce(row_count, 0) AS municipalities, avg_literacy_rate, official_rate,
    avg_literacy_rate - official_rate AS difference,
    CASE
        WHEN row_count IS NULL THEN 'no_municipalities'
        WHEN official_rate IS NULL THEN 'no_official_rate'
        WHEN abs(avg_literacy_rate - official_rate) > 5 THEN 'large_difference'
        ELSE 'agrees'
    END AS status
FROM (
    SELECT state_code, year, count(*) AS row_count, avg(literacy_rate) AS avg_literacy_rate
    FROM judged_measurements WHERE outcome = 'kept' GROUP BY ALL
)
FULL JOIN (
    SELECT state_code, year, taxa_alfabetizacao AS official_rate
    FROM first_lines WHERE origin = 'state_results' AND state_code IS NOT NULL AND year IS NOT NULL
) USING (state_code, year)
