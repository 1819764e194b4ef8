-- uses: panel
SELECT *, (literacy_rate >= municipality_target_literacy_2024)::INTEGER AS label FROM panel WHERE label IS NOT NULL
