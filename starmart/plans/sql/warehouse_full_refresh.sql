-- uses: api_response_audit, dated_service_records
WITH staged AS (
  SELECT * FROM dated_service_records WHERE response_id IN (SELECT response_id FROM api_response_audit WHERE is_current)
), placed AS (
  SELECT *,
         unnest(['daily_province', 'monthly_province', 'yearly_province',
                 'monthly_district', 'yearly_district']) AS fact,
         unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS geo_id,
         unnest([nama_prov, nama_prov, nama_prov, nama_kab, nama_kab]) AS name,
         unnest([tanggal, tanggal[:7], tanggal[:4], tanggal[:7], tanggal[:4]]) AS period
  FROM staged
), names AS (
  SELECT fact, geo_id, first(name ORDER BY kode_prov NULLS LAST, name) AS geo_name
  FROM placed WHERE length(name) <= 255 GROUP BY ALL
), totals AS (
  SELECT fact, geo_id, case_id, period, coalesce(sum(counts[case_id]), 0)::BIGINT AS total
  FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM placed)
  WHERE geo_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY geo_id, case_id, period) AS id,
       geo_id, geo_name, case_id, period, total
FROM totals LEFT JOIN names USING (fact, geo_id)
