-- uses: dated_file_records
WITH placed AS (
  SELECT kode_prov AS province_id, counts,
         unnest(['daily_province', 'monthly_province', 'yearly_province']) AS fact,
         unnest([tanggal, tanggal[:7], tanggal[:4]]) AS period
  FROM dated_file_records
  WHERE kode_prov IS NOT NULL AND date IS NOT NULL
)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY province_id, case_id, period) AS id,
       province_id, case_id, period, coalesce(sum(counts[case_id]), 0)::BIGINT AS total
FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM placed)
GROUP BY fact, province_id, case_id, period
