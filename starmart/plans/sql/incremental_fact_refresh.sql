-- uses: daily_province_fact, merged_counts
WITH rebuilt AS (
  SELECT kode_prov AS province_id, case_id, date, coalesce(sum(counts[case_id]), 0)::BIGINT AS new_total
  FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM merged_counts)
  WHERE kode_prov IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT province_id, case_id, date, total AS old_total, new_total
FROM daily_province_fact FULL JOIN rebuilt USING (province_id, case_id, date)
WHERE total IS DISTINCT FROM new_total
