-- uses: file_records
SELECT file_id, line_no,
       try_cast(string_split(closecontact, '.')[1] AS BIGINT) AS closecontact,
       try_cast(string_split(confirmation, '.')[1] AS BIGINT) AS confirmation,
       try_cast(string_split(probable, '.')[1] AS BIGINT) AS probable,
       try_cast(string_split(suspect, '.')[1] AS BIGINT) AS suspect,
       try_cast(string_split(closecontact_dikarantina, '.')[1] AS BIGINT) AS closecontact_dikarantina,
       try_cast(string_split(closecontact_discarded, '.')[1] AS BIGINT) AS closecontact_discarded,
       try_cast(string_split(closecontact_meninggal, '.')[1] AS BIGINT) AS closecontact_meninggal,
       try_cast(string_split(confirmation_a, '.')[1] AS BIGINT) AS confirmation_a,
       try_cast(string_split(confirmation_b, '.')[1] AS BIGINT) AS confirmation_b,
       try_cast(string_split(kode_kab, '.')[1] AS BIGINT) AS kode_kab,
       try_cast(string_split(kode_prov, '.')[1] AS BIGINT) AS kode_prov,
       nama_kab,
       nama_prov,
       try_cast(string_split(probable_diisolasi, '.')[1] AS BIGINT) AS probable_diisolasi,
       try_cast(string_split(probable_discarded, '.')[1] AS BIGINT) AS probable_discarded,
       try_cast(string_split(probable_meninggal, '.')[1] AS BIGINT) AS probable_meninggal,
       try_cast(string_split(suspect_diisolasi, '.')[1] AS BIGINT) AS suspect_diisolasi,
       try_cast(string_split(suspect_discarded, '.')[1] AS BIGINT) AS suspect_discarded,
       try_cast(string_split(suspect_meninggal, '.')[1] AS BIGINT) AS suspect_meninggal,
       tanggal
FROM file_records
WHERE fault IS NULL
