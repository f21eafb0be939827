-- uses: csv_typed_scan, case_dimension
SELECT 'province' AS dimension, kode_prov AS id, NULL::BIGINT AS parent_id, min(nama_prov) AS name,
       NULL::TEXT AS status_name
FROM csv_typed_scan
WHERE kode_prov IS NOT NULL AND length(nama_prov) <= 255
GROUP BY kode_prov
UNION ALL
SELECT 'district', kode_kab, kode_prov, nama_kab, NULL
FROM csv_typed_scan
WHERE kode_kab IS NOT NULL AND length(nama_kab) <= 255
QUALIFY row_number() OVER (PARTITION BY kode_kab ORDER BY kode_prov NULLS LAST, nama_kab) = 1
UNION ALL
SELECT 'case', case_id, NULL, status_detail, status_name FROM case_dimension
