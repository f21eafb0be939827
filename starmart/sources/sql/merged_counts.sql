-- uses: dated_counts, latest_updates
-- The staged rows after the latest updates have replaced those of their district and date.
SELECT * FROM dated_counts ANTI JOIN latest_updates USING (kode_kab, date)
UNION ALL BY NAME
SELECT * FROM latest_updates
