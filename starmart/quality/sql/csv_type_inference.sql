-- uses: file_lines, file_headers
WITH used AS (
  SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
  FROM file_lines JOIN (SELECT file_id, count(*) AS width FROM file_headers GROUP BY file_id) USING (file_id)
  WHERE line_no > 1 AND line <> '' AND len(fields) = width
)
SELECT file_id, position, column_name, count(field) AS row_count,
       count(*) FILTER (field IN ('', 'NA', 'n/a')) AS missing,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?|NA|n/a|')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM file_headers LEFT JOIN used USING (file_id, position)
GROUP BY file_id, position, column_name
