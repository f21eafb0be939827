-- uses: api_response_audit
-- The JSON objects in the content of every usable response.
SELECT *
FROM (
  SELECT response_id, url, fetched_at, is_current,
         generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
  FROM (
    SELECT *, json_extract(CASE WHEN outcome = 'ok' THEN body END, '$.data.content[*]') AS elements
    FROM api_responses JOIN api_response_audit USING (response_id)
  )
)
WHERE json_type(record) = 'OBJECT'
