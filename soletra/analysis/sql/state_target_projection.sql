-- uses: panel
WITH paces AS (
    SELECT
        state_code, min(year) AS first_year, max(year) AS last_year, arg_max(rate, year) AS last_rate,
        (last_rate - arg_min(rate, year)) / nullif(last_year - first_year, 0) AS yearly_growth
    FROM (SELECT state_code, year, avg(literacy_rate) AS rate FROM panel WHERE literacy_rate IS NOT NULL GROUP BY ALL)
    GROUP BY state_code
), goals AS (
    SELECT state_code, first(state_target_literacy_2030 ORDER BY year DESC, row_no) AS target_2030
    FROM panel WHERE state_target_literacy_2030 IS NOT NULL GROUP BY state_code
)
SELECT
    *,
    CASE
        WHEN target_2030 IS NULL THEN NULL
        WHEN last_rate >= target_2030 THEN 0
        WHEN yearly_growth > 0 THEN (target_2030 - last_rate) / yearly_growth
    END AS years_needed
FROM paces LEFT JOIN goals USING (state_code)
