-- uses: dated_counts
WITH seen AS (
  SELECT kode_kab AS district_id, max(date) AS last_reported
  FROM dated_counts WHERE kode_kab IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), latest AS (
  SELECT kode_kab AS district_id, kode_prov, nama_kab
  FROM dated_counts
  WHERE kode_kab IS NOT NULL AND kode_prov IS NOT NULL AND length(nama_kab) <= 255 AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kode_kab ORDER BY date DESC, kode_prov, nama_kab) = 1
)
SELECT district_id,
       CASE WHEN district_name IS NULL THEN 'missing'
            WHEN coalesce((SELECT max(date) FROM dated_counts) - last_reported > 60, true) THEN 'silent'
            WHEN kode_prov IS NOT NULL AND province_id IS DISTINCT FROM kode_prov THEN 'moved'
            WHEN district_name <> nama_kab THEN 'renamed' END AS finding,
       province_id AS stored_province_id, district_name AS stored_name,
       kode_prov AS reported_province_id, nama_kab AS reported_name, last_reported
FROM stored_districts FULL JOIN (FROM seen LEFT JOIN latest USING (district_id)) USING (district_id)
WHERE finding IS NOT NULL
