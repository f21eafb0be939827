-- uses: dated_counts
WITH periods AS (
  SELECT *, unnest([tanggal[:7], tanggal[:4], 'all']) AS period FROM dated_counts WHERE date IS NOT NULL
), places AS (
  SELECT 'district' AS level, kode_prov AS province_id, kode_kab AS district_id, period, counts
  FROM periods WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL
  UNION ALL SELECT 'province', kode_prov, NULL, period, counts FROM periods WHERE kode_prov IS NOT NULL
  UNION ALL SELECT 'all', NULL, NULL, period, counts FROM periods
)
SELECT level, province_id, district_id, period, count(*) AS row_count,
       coalesce(sum(list_sum(counts[1:3])), 0)::BIGINT AS closecontact,
       coalesce(sum(list_sum(counts[4:6])), 0)::BIGINT AS probable,
       coalesce(sum(list_sum(counts[7:9])), 0)::BIGINT AS suspect
FROM places
GROUP BY ALL
