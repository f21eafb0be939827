-- uses: dated_counts
WITH days AS (
  SELECT kode_kab, date, kode_prov, nama_kab
  FROM dated_counts
  WHERE kode_kab IS NOT NULL AND kode_prov IS NOT NULL AND nama_kab IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kode_kab, date ORDER BY kode_prov, nama_kab) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY kode_kab ORDER BY date)
            - row_number() OVER (PARTITION BY kode_kab, kode_prov, nama_kab ORDER BY date) AS run
  FROM days
)
SELECT kode_kab AS district_id, (row_number() OVER versions)::INT AS version, kode_prov AS province_id,
       nama_kab AS district_name, min(date) AS valid_from, lead(min(date)) OVER versions AS valid_to,
       count(*) AS days_reported
FROM runs
GROUP BY kode_kab, kode_prov, nama_kab, run
WINDOW versions AS (PARTITION BY kode_kab ORDER BY min(date))
