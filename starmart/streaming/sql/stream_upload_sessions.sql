WITH instants AS (
  SELECT kode_prov, received_at, count(DISTINCT update_id) AS updates,
         coalesce(received_at - lag(received_at) OVER in_time > INTERVAL 30 MINUTES, true) AS opens
  FROM feed_updates
  WHERE kode_prov IS NOT NULL
  GROUP BY kode_prov, received_at
  WINDOW in_time AS (PARTITION BY kode_prov ORDER BY received_at)
)
SELECT kode_prov AS province_id, min(received_at) AS session_start, max(received_at) AS session_end,
       sum(updates)::BIGINT AS updates
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY kode_prov ORDER BY received_at) AS session_no FROM instants)
GROUP BY kode_prov, session_no
