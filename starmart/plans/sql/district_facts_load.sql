-- uses: dated_file_records
WITH placed AS (
  SELECT kode_kab AS district_id, counts,
         unnest(['monthly_district', 'yearly_district']) AS fact,
         unnest([tanggal[:7], tanggal[:4]]) AS period
  FROM dated_file_records
  WHERE kode_kab IS NOT NULL AND date IS NOT NULL
)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY district_id, case_id, period) AS id,
       district_id, case_id, period, coalesce(sum(counts[case_id]), 0)::BIGINT AS total
FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM placed)
GROUP BY fact, district_id, case_id, period
