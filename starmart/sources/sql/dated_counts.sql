-- Staged rows with the date, if it is valid, and the nine case counts as a list.
SELECT *,
       CASE WHEN regexp_full_match(tanggal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND tanggal NOT LIKE '0000%'
            THEN try_cast(tanggal AS DATE) END AS date,
       [closecontact_dikarantina, closecontact_discarded, closecontact_meninggal,
        probable_diisolasi, probable_discarded, probable_meninggal,
        suspect_diisolasi, suspect_discarded, suspect_meninggal] AS counts
FROM staged_counts
