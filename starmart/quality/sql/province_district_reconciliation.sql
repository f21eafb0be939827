-- uses: long_counts
WITH parents AS (
  SELECT kode_kab AS district_id, min(kode_prov) AS parent FROM staged_counts WHERE length(nama_kab) <= 255 GROUP BY ALL
), sides AS (
  SELECT province_id, case_id, month, amount AS own, 0 AS rolled_up FROM long_counts
  UNION ALL
  SELECT parent, case_id, month, 0, amount FROM long_counts JOIN parents USING (district_id)
)
SELECT province_id, case_id, month, sum(own)::BIGINT AS province_total, sum(rolled_up)::BIGINT AS district_total,
       sum(own - rolled_up)::BIGINT AS difference
FROM sides
WHERE province_id IS NOT NULL
GROUP BY ALL
HAVING difference <> 0
