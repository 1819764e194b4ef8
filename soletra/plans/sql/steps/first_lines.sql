-- uses: typed_lines
SELECT * FROM typed_lines
QUALIFY line_no = min(line_no) OVER (
    PARTITION BY origin, municipality_id, year, CASE WHEN origin != 'directory' THEN state_code END
)
