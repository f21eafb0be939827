-- uses: monthly_district_fact
SELECT earlier.id AS old_id, rebuilt.id AS new_id, district_id, case_id, month
FROM (SELECT *, month_label AS month FROM stored_monthly) AS earlier
LEFT JOIN monthly_district_fact AS rebuilt USING (district_id, case_id, month)
