-- uses: service_objects
WITH sent AS (
  SELECT response_id, record_no, fetched_at,
         record ->> 'CLOSECONTACT' AS closecontact,
         record ->> 'CONFIRMATION' AS confirmation,
         record ->> 'PROBABLE' AS probable,
         record ->> 'SUSPECT' AS suspect,
         record ->> 'closecontact_dikarantina' AS closecontact_dikarantina,
         record ->> 'closecontact_discarded' AS closecontact_discarded,
         record ->> 'closecontact_meninggal' AS closecontact_meninggal,
         record ->> 'confirmation_a' AS confirmation_a,
         record ->> 'confirmation_b' AS confirmation_b,
         record ->> 'kode_kab' AS kode_kab,
         record ->> 'kode_prov' AS kode_prov,
         record ->> 'nama_kab' AS nama_kab,
         record ->> 'nama_prov' AS nama_prov,
         record ->> 'probable_diisolasi' AS probable_diisolasi,
         record ->> 'probable_discarded' AS probable_discarded,
         record ->> 'probable_meninggal' AS probable_meninggal,
         record ->> 'suspect_diisolasi' AS suspect_diisolasi,
         record ->> 'suspect_discarded' AS suspect_discarded,
         record ->> 'suspect_meninggal' AS suspect_meninggal,
         record ->> 'tanggal' AS tanggal
  FROM service_objects
)
SELECT response_id, record_no, fetched_at,
       try_cast(regexp_extract(
         COLUMNS('^(closecontact.*|confirmation.*|probable|suspect|kode.*)$'), '^-?[0-9]+$'
       ) AS BIGINT) AS "\0",
       nama_kab, nama_prov,
       try_cast(regexp_extract(COLUMNS('^(probable|suspect)_.*'), '^-?[0-9]+$') AS BIGINT) AS "\0",
       tanggal
FROM sent
