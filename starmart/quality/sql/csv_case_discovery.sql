-- uses: file_headers
SELECT file_id, position, column_name, split_part(column_name, '_', 1) AS status_name,
       CASE WHEN contains(column_name, '_') THEN column_name END AS status_detail,
       CASE WHEN contains(column_name, '_')
            THEN row_number() OVER (PARTITION BY file_id, contains(column_name, '_') ORDER BY position)
       END::INT AS case_id,
       nullif(greatest(row_number() OVER (PARTITION BY file_id ORDER BY position) - 3, 0), 0)::INT AS legacy_case_id
FROM file_headers
WHERE regexp_matches(lower(column_name), 'suspect|closecontact|probable')
