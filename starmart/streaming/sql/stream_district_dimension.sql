WITH seen AS (
  SELECT kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name,
         min(received_at) OVER (PARTITION BY kode_kab) AS first_seen, received_at AS last_seen,
         kode_kab NOT IN (SELECT district_id FROM stored_districts) AS is_new
  FROM feed_updates
  WHERE kode_kab IS NOT NULL AND length(nama_kab) <= 255
  QUALIFY row_number() OVER (PARTITION BY kode_kab ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM seen
UNION ALL
SELECT *, NULL, NULL, false FROM stored_districts ANTI JOIN seen USING (district_id)
