-- uses: dated_counts
-- One row per staged row with a valid date and case, a missing count being 0.
SELECT kode_prov AS province_id, kode_kab AS district_id, date, tanggal[:7] AS month, tanggal[:4] AS year,
       unnest(range(1, 10))::INT AS case_id, coalesce(unnest(counts), 0) AS amount
FROM dated_counts
WHERE date IS NOT NULL
