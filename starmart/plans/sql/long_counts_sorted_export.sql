-- uses: dated_counts, case_dimension
SELECT row_number() OVER (ORDER BY tanggal, kode_prov, status_detail, kode_kab, total) AS row_no,
       tanggal, kode_prov, kode_kab, case_id, status_detail, total
FROM (SELECT *, unnest(range(1, 10))::INT AS case_id, unnest(counts) AS total FROM dated_counts)
JOIN case_dimension USING (case_id)
