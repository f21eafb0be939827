WITH offers AS (
  SELECT 'province' AS dimension, kode_prov AS id, NULL::BIGINT AS parent_id, nama_prov AS name, true AS inserted,
         received_at, update_id
  FROM feed_updates
  UNION ALL SELECT 'district', kode_kab, kode_prov, nama_kab, true, received_at, update_id FROM feed_updates
  UNION ALL SELECT 'province', province_id, NULL, province_name, false, NULL, NULL FROM stored_provinces
  UNION ALL SELECT 'district', district_id, province_id, district_name, false, NULL, NULL FROM stored_districts
)
SELECT dimension, id, parent_id, name, inserted
FROM offers
WHERE NOT inserted OR (id IS NOT NULL AND length(name) <= 255)
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY inserted, received_at, update_id) = 1
