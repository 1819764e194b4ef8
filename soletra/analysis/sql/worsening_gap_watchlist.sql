-- uses: latest_loads
SELECT
    municipality_id, arg_max(state_code, year) AS state_code, count(*)::INTEGER AS years_compared,
    min(year) AS first_year, max(year) AS last_year, arg_min(gap, year) AS first_gap, arg_max(gap, year) AS last_gap
FROM (
    SELECT
        *, literacy_rate - target_municipality AS gap,
        lag(gap) OVER (PARTITION BY municipality_id ORDER BY year) AS gap_before
    FROM latest_loads WHERE gap IS NOT NULL
)
GROUP BY municipality_id
HAVING max(gap) < 0 AND bool_and(gap < gap_before)
