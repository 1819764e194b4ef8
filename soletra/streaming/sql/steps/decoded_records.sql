SELECT
    *,
    CASE
        WHEN coalesce(payload_base64, '') = '' THEN 'no_data'
        WHEN NOT regexp_full_match(payload_base64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN 'bad_base64'
        WHEN payload IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(payload) THEN 'bad_json'
        WHEN json_type(payload) = 'NULL' THEN 'json_null'
    END AS reason
FROM (SELECT *, TRY(decode(from_base64(payload_base64))) AS payload FROM stream_records)
