WITH RECURSIVE places AS (
  SELECT DISTINCT kode_kab, kode_prov, nullif(nama_kab, '') AS name FROM staged_counts WHERE kode_kab IS NOT NULL
), hubs AS (
  SELECT kode_kab, min(kode_kab) OVER (PARTITION BY kode_prov, name) AS hub
  FROM places WHERE kode_prov IS NOT NULL AND name IS NOT NULL
), links AS (
  SELECT kode_kab AS district_id, hub AS neighbour FROM hubs UNION SELECT hub, kode_kab FROM hubs
), reached(district_id, origin) AS (
  SELECT kode_kab, kode_kab FROM places
  UNION
  SELECT neighbour, origin FROM reached JOIN links USING (district_id) WHERE origin < neighbour
)
SELECT district_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY district_id
