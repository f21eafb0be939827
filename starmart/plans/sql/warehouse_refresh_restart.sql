-- uses: daily_province_fact, monthly_province_fact, yearly_province_fact, monthly_district_fact, yearly_district_fact
SELECT fact, case_id, period[:4] AS year, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(total)::BIGINT AS total
FROM (
  SELECT 'daily_province' AS fact, id, case_id, date::TEXT AS period, total FROM daily_province_fact
  UNION ALL SELECT 'monthly_province', id, case_id, month, total FROM monthly_province_fact
  UNION ALL SELECT 'yearly_province', id, case_id, year, total FROM yearly_province_fact
  UNION ALL SELECT 'monthly_district', id, case_id, month, total FROM monthly_district_fact
  UNION ALL SELECT 'yearly_district', id, case_id, year, total FROM yearly_district_fact
)
GROUP BY ALL
