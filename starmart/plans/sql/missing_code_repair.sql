-- uses: dated_counts
WITH numbered AS MATERIALIZED (
  SELECT *, row_number() OVER () AS row_no, kode_kab IS NOT NULL AND kode_prov IS NOT NULL AS whole FROM dated_counts
), matches AS (
  SELECT sent.row_no, donor.kode_kab, donor.kode_prov, donor.date
  FROM numbered AS sent JOIN numbered AS donor USING (kode_kab)
  WHERE NOT sent.whole AND donor.whole AND donor.date <= sent.date
  UNION ALL
  SELECT sent.row_no, donor.kode_kab, donor.kode_prov, donor.date
  FROM numbered AS sent JOIN numbered AS donor USING (nama_kab)
  WHERE sent.kode_kab IS NULL AND donor.whole AND donor.date <= sent.date AND nama_kab <> ''
    AND coalesce(sent.kode_prov = donor.kode_prov, true)
), candidates AS (
  SELECT row_no, list(DISTINCT [kode_kab, kode_prov]) AS codes
  FROM (FROM matches QUALIFY date = max(date) OVER (PARTITION BY row_no)) GROUP BY row_no
)
SELECT * EXCLUDE (date, counts, row_no, whole, codes) REPLACE (
         CASE WHEN len(codes) = 1 THEN codes[1][1] ELSE kode_kab END AS kode_kab,
         CASE WHEN len(codes) = 1 THEN codes[1][2] ELSE kode_prov END AS kode_prov),
       CASE WHEN whole THEN 'complete' WHEN date IS NULL THEN 'bad_date' WHEN codes IS NULL THEN 'no_match'
            WHEN len(codes) > 1 THEN 'ambiguous' ELSE 'repaired' END AS outcome
FROM numbered LEFT JOIN candidates USING (row_no)
