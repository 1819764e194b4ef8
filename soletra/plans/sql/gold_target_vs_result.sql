-- uses: own_year_targets
SELECT
    year, state_code, state_name, region, municipality_id, municipality_name, literacy_rate,
    target_municipality, literacy_rate - target_municipality AS gap_municipality,
    target_state, literacy_rate - target_state AS gap_state,
    target_national, literacy_rate - target_national AS gap_national,
    CASE WHEN gap_municipality >= 0 THEN true WHEN target_municipality IS NOT NULL THEN false END
        AS reached_target_municipality
FROM own_year_targets
