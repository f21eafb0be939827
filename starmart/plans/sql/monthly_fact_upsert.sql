-- uses: monthly_district_fact
SELECT coalesce(
         earlier.id,
         (SELECT coalesce(max(id), 0) FROM stored_monthly)
         + row_number() OVER (PARTITION BY earlier.id IS NULL ORDER BY district_id, case_id, month)
       ) AS id,
       district_id, case_id, month, coalesce(incoming.total, earlier.total) AS total,
       CASE WHEN earlier.id IS NULL THEN 'inserted'
            WHEN incoming.id IS NULL THEN 'kept'
            WHEN incoming.total = earlier.total THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (SELECT *, month_label AS month FROM stored_monthly) AS earlier
FULL JOIN monthly_district_fact AS incoming USING (district_id, case_id, month)
