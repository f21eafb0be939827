-- uses: dated_counts
SELECT kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name, date,
       try_cast(closecontact AS INT) AS closecontact, try_cast(confirmation AS INT) AS confirmation,
       try_cast(probable AS INT) AS probable, try_cast(suspect AS INT) AS suspect,
       CASE WHEN kode_kab IS NULL THEN 'null_key'
            WHEN nama_kab IS NULL THEN 'null_name'
            WHEN length(nama_kab) > 255 THEN 'name_too_long'
            WHEN tanggal IS NOT NULL AND date IS NULL THEN 'bad_date'
            WHEN greatest(closecontact, confirmation, probable, suspect) > 2147483647
              OR least(closecontact, confirmation, probable, suspect) < -2147483648 THEN 'out_of_range'
            ELSE 'loaded' END AS outcome
FROM dated_counts
