-- uses: monthly_province_fact
WITH months AS (SELECT *, month[:4]::INT * 12 + month[6:]::INT AS n FROM monthly_province_fact)
SELECT province_id, case_id, month, total, previous_total, last_year_total,
       CASE WHEN previous_total > 0 THEN (total - previous_total) / previous_total END AS change_ratio
FROM months
LEFT JOIN (SELECT province_id, case_id, n + 1 AS n, total AS previous_total FROM months)
  USING (province_id, case_id, n)
LEFT JOIN (SELECT province_id, case_id, n + 12 AS n, total AS last_year_total FROM months)
  USING (province_id, case_id, n)
