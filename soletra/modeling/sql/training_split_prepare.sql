-- uses: labelled_rows, derived_features
SELECT
    row_no, CASE year WHEN 2023 THEN 'train' ELSE 'test' END AS split, municipality_id, label, state_name, region,
    municipality_target_participation_rate, state_target_participation_rate, state_target_literacy_2024, region_code
FROM labelled_rows JOIN derived_features USING (row_no) WHERE year IN (2023, 2024)
