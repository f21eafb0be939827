-- uses: api_response_audit, dated_service_records
WITH fetches AS (
  SELECT url, response_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS age
  FROM api_responses JOIN api_response_audit USING (response_id)
  WHERE record_count IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY url) > 1
), totals AS (
  SELECT url, age, kode_kab, tanggal, case_id, coalesce(sum(counts[case_id]), 0)::BIGINT AS total
  FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM dated_service_records) JOIN fetches USING (response_id)
  WHERE kode_kab IS NOT NULL AND tanggal IS NOT NULL
  GROUP BY ALL
)
SELECT url, kode_kab, tanggal, case_id,
       CASE WHEN earlier.total IS NULL THEN 'added'
            WHEN later.total IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.total AS old_total, later.total AS new_total
FROM (FROM totals WHERE age = 2) AS earlier
FULL JOIN (FROM totals WHERE age = 1) AS later USING (url, kode_kab, tanggal, case_id)
WHERE earlier.total IS DISTINCT FROM later.total
