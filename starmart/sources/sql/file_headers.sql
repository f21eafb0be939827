-- uses: file_lines
-- One row per file and header column.
SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
FROM file_lines
WHERE line_no = 1
