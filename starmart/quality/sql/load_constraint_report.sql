WITH candidates AS (
  SELECT 'province_table' AS table_name, kode_prov AS code, nama_prov AS name, count(*) AS behind
  FROM staged_counts GROUP BY kode_prov, nama_prov
  UNION ALL
  SELECT 'district_table', kode_kab, nama_kab, count(*) FROM staged_counts GROUP BY kode_kab, kode_prov, nama_kab
), tested AS (
  SELECT table_name, behind, unnest(['key_null', 'name_null', 'name_too_long', 'key_conflict']) AS rule,
         unnest([code IS NULL, name IS NULL, length(name) > 255, rivals > 1]) AS broken
  FROM (SELECT *, count(code) OVER (PARTITION BY table_name, code) AS rivals FROM candidates)
), rules AS (
  SELECT table_name, unnest(['key_null', 'name_null', 'name_too_long', 'key_conflict']) AS rule
  FROM (SELECT unnest(['province_table', 'district_table']) AS table_name)
)
SELECT table_name, rule, count(behind) AS violations, coalesce(sum(behind), 0)::BIGINT AS feed_rows,
       count(behind) > 0 AND rule <> 'key_conflict' AS fails_load
FROM rules LEFT JOIN (FROM tested WHERE broken) USING (table_name, rule)
GROUP BY table_name, rule
