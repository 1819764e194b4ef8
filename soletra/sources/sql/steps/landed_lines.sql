SELECT
    file_id, line_no,
    TRY_CAST(regexp_extract(file_path, '(^|/)dt=(\d{4}-\d\d-\d\d)/', 2) AS DATE) AS dt,
    CASE WHEN json_valid(line) THEN json_type(line) != 'OBJECT' ELSE true END AS corrupt,
    CASE WHEN NOT corrupt THEN line END AS document
FROM (
    SELECT file_id, file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM landing_files)
    WHERE regexp_matches(lower(file_path), '\.(json|ndjson|jsonl)$')
)
WHERE NOT regexp_full_match(line, '[\s\v\x85\pZ]*')
