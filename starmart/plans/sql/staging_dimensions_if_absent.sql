SELECT 'province_table' AS table_name, NULL::BIGINT AS kode_kab, kode_prov, nama_prov AS name FROM staged_counts
UNION
SELECT 'district_table', kode_kab, kode_prov, nama_kab FROM staged_counts
