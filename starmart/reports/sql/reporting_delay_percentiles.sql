-- uses: dated_updates
WITH first_reports AS (
  SELECT kode_prov, (received_at::DATE - date)::INT AS delay
  FROM dated_updates
  WHERE kode_kab IS NOT NULL AND kode_prov IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kode_kab, date ORDER BY received_at, update_id) = 1
)
SELECT kode_prov AS province_id, count(*) AS reports, avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_days,
       list(delay ORDER BY delay)[(90 * count(*) + 99) // 100] AS p90_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_days,
       max(delay) AS max_days
FROM first_reports
GROUP BY kode_prov
