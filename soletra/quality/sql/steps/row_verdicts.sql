-- uses: judged_panel
FROM judged_panel
UNPIVOT (fails FOR check_name IN (not_null, unique_key, value_range, valid_categories, referential_integrity))
