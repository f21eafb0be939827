-- DuckDB's parser tolerates NaN, Infinity and trailing commas, which JSON does not.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                   regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
                 ) THEN body END AS document
  FROM api_responses
), counted AS (
  SELECT *, CASE WHEN status_code = 200 AND json_type(document, '$.data.content') = 'ARRAY'
                 THEN len([kind FOR kind IN json_type(document, '$.data.content[*]') IF kind = 'OBJECT'])
            END AS record_count
  FROM parsed
)
SELECT response_id,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN record_count IS NULL THEN 'no_content'
            WHEN record_count = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       record_count,
       record_count IS NOT NULL AND 1 = row_number() OVER (
         PARTITION BY url, record_count IS NULL ORDER BY fetched_at DESC, response_id DESC
       ) AS is_current
FROM counted
