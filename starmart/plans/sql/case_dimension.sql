SELECT (row_number() OVER ())::INT AS case_id, split_part(column_name, '_', 1) AS status_name,
       column_name AS status_detail
FROM (DESCRIBE staged_counts)
WHERE regexp_matches(lower(column_name), 'suspect|closecontact|probable') AND contains(column_name, '_')
