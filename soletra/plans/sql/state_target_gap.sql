-- uses: gold_target_vs_result
SELECT
    *, (avg_gap >= 0) IS TRUE AS reached,
    (row_number() OVER (ORDER BY avg_gap NULLS LAST, state_code, state_name))::INTEGER AS rank_no
FROM (
    SELECT
        year, state_code, state_name, avg(literacy_rate) AS avg_result, avg(target_state) AS avg_target,
        avg(gap_state) AS avg_gap
    FROM gold_target_vs_result
    WHERE state_name IS NOT NULL AND year = (SELECT max(year) FROM gold_target_vs_result WHERE target_state IS NOT NULL)
    GROUP BY ALL HAVING count(target_state) > 0
)
