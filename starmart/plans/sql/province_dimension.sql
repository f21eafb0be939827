SELECT kode_prov AS province_id, min(nama_prov) AS province_name
FROM staged_counts
WHERE kode_prov IS NOT NULL AND length(nama_prov) <= 255
GROUP BY kode_prov
