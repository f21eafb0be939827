-- uses: dated_updates
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN kode_kab IS NULL OR date IS NULL THEN 'no_key'
            WHEN kode_kab NOT IN (SELECT district_id FROM stored_districts) THEN 'unknown_district'
            WHEN received_at::DATE - date > 3 THEN 'late'
            ELSE 'on_time' END AS state,
       count(*) AS updates
FROM dated_updates
GROUP BY hour_start, state
