SELECT DISTINCT ON (kode_kab) kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name
FROM staged_counts
WHERE kode_kab IS NOT NULL AND length(nama_kab) <= 255
ORDER BY kode_kab, kode_prov NULLS LAST, nama_kab
