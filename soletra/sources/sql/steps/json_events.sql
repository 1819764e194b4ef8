-- Types the event fields of `documents`, whose column `document` is a JSON object or null.
WITH fields AS (
    SELECT
        * EXCLUDE (document),
        [
            CASE WHEN json_type(document, '$.' || name) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(document, '$.' || name) END
            FOR name IN ['event_id', 'municipality_id', 'state_code', 'source', 'event_timestamp']
        ] AS texts,
        [
            TRY_CAST(regexp_extract(
                json_extract_string(document, '$.' || name),
                '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
            ) AS DOUBLE)
            FOR name IN ['year', 'literacy_percentage']
        ] AS numbers
    FROM documents
)
SELECT
    * EXCLUDE (texts, numbers),
    texts[1] AS event_id, texts[2] AS municipality_id, texts[3] AS state_code,
    CASE WHEN numbers[1] = floor(numbers[1]) THEN TRY_CAST(numbers[1] AS INTEGER) END AS year,
    CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS literacy_percentage,
    texts[4] AS source, texts[5] AS event_timestamp
FROM fields
