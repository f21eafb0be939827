-- uses: file_records
WITH checked AS (
  SELECT file_id, line_no,
         CASE WHEN fault IS NOT NULL THEN fault
              WHEN NOT regexp_full_match(tanggal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR tanggal LIKE '0000%'
                   OR (tanggal IS NOT NULL AND try_cast(tanggal AS DATE) IS NULL) THEN 'bad_date'
              WHEN kode_prov IS NULL OR kode_kab IS NULL THEN 'null_key'
              WHEN NOT coalesce(length(nama_prov) <= 255 AND length(nama_kab) <= 255, false) THEN 'bad_name'
         END AS problem
  FROM file_records
)
SELECT file_id, arg_min(problem, line_no) AS fault, min(line_no) FILTER (problem IS NOT NULL) AS line_no,
       CASE WHEN count(problem) = 0 THEN count(line_no) ELSE 0 END AS rows_loaded
FROM csv_files LEFT JOIN checked USING (file_id)
GROUP BY file_id
