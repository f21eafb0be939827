-- Every line of every hand-off file, with its fields unless its quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
         CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE rtrim(field, ',') END
         FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM (
  SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
  FROM (SELECT file_id, string_split_regex(csv_text, '\r?\n') AS lines FROM csv_files WHERE csv_text <> '')
)
