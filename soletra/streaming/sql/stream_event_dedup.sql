SELECT DISTINCT * REPLACE (IF(isnan(literacy_percentage), NULL, literacy_percentage) AS literacy_percentage)
FROM measurement_events
