-- uses: dated_updates
WITH known AS (
  SELECT *
  FROM (SELECT *, unnest([0, 1, 3, 7, 14]) AS horizon_days FROM dated_updates)
  WHERE kode_kab IS NOT NULL AND kode_prov IS NOT NULL AND received_at::DATE <= date + horizon_days
  QUALIFY row_number() OVER (PARTITION BY kode_kab, date, horizon_days ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT kode_prov AS province_id, date, horizon_days, count(*) AS districts,
       coalesce(sum(list_sum(counts)), 0)::BIGINT AS total
FROM known
GROUP BY ALL
