-- uses: service_objects
WITH sent AS (
  SELECT response_id, fetched_at, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS type
  FROM service_objects
)
SELECT field,
       CASE WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind,
       count(*) AS records, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field IN (
         SELECT CASE WHEN contains(column_name, '_') OR column_name = 'tanggal' THEN column_name
                     ELSE upper(column_name) END
         FROM (DESCRIBE staged_counts)
       ) AS declared
FROM sent
GROUP BY field, kind
