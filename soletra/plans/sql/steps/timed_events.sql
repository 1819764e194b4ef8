-- uses: event_feed
SELECT
    event_id, repeat('0', greatest(7 - length(id), 0)) || id AS municipality_id, year,
    IF(isnan(literacy_percentage), NULL, literacy_percentage) AS literacy_rate,
    NULL::DOUBLE AS avg_portuguese_score, source,
    TRY_CAST(parts.clock AS TIMESTAMP) - to_minutes(
        CASE parts.sign WHEN '-' THEN -1 ELSE 1 END
        * (coalesce(TRY_CAST(parts.hours AS INTEGER), 0) * 60 + coalesce(TRY_CAST(parts.minutes AS INTEGER), 0))
    ) AS event_time,
    sequence_number
FROM (
    SELECT
        *,
        regexp_replace(municipality_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id,
        regexp_extract(
            event_timestamp, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS parts
    FROM event_feed
)
