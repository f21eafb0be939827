SELECT link, missing_id, count(*) AS row_count
FROM (
  SELECT 'fact_district' AS link, district_id AS missing_id
  FROM stored_monthly ANTI JOIN stored_districts USING (district_id)
  UNION ALL
  SELECT 'fact_case', case_id FROM stored_monthly WHERE case_id NOT BETWEEN 1 AND 9
  UNION ALL
  SELECT 'district_province', province_id FROM stored_districts ANTI JOIN stored_provinces USING (province_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
