SELECT (row_number() OVER (
         ORDER BY tanggal, kode_prov, kode_kab, closecontact, confirmation, probable, suspect,
                  closecontact_dikarantina, closecontact_discarded, closecontact_meninggal, confirmation_a,
                  confirmation_b, nama_kab, nama_prov, probable_diisolasi, probable_discarded,
                  probable_meninggal, suspect_diisolasi, suspect_discarded, suspect_meninggal
       ))::INT AS position,
       *, count(*) OVER () AS table_rows
FROM staged_counts
QUALIFY position <= 5
