-- uses: measure_values
SELECT
    split_part(column_name, '_', 1) AS target_level, TRY_CAST(right(column_name, 4) AS INTEGER) AS target_year,
    avg(value) AS mean_target, count(value) AS value_count, 100 * avg((value IS NULL)::INTEGER) AS null_percent
FROM measure_values WHERE regexp_matches(column_name, '_target_literacy_\d+$')
GROUP BY column_name
