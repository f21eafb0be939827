-- uses: dated_updates
-- The last update to arrive for each district and valid date.
SELECT *
FROM dated_updates
WHERE kode_kab IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kode_kab, date ORDER BY received_at DESC, update_id DESC) = 1
