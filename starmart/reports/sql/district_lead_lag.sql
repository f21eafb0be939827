-- uses: long_counts
WITH days AS (
  SELECT province_id, district_id, date, sum(amount) AS value
  FROM long_counts WHERE case_id = 7 AND province_id IS NOT NULL AND district_id IS NOT NULL GROUP BY ALL
), provinces AS (
  SELECT province_id, date, sum(value) AS total, count(*) AS senders FROM days GROUP BY ALL
), shifted AS (
  SELECT * REPLACE (date + lag_days AS date) FROM (SELECT *, unnest([-14, -7, 0, 7, 14]) AS lag_days FROM days)
), paired AS (
  SELECT province_id, district_id, lag_days, shifted.value, total - coalesce(own.value, 0) AS rest
  FROM shifted
  JOIN provinces USING (province_id, date)
  LEFT JOIN days AS own USING (province_id, district_id, date)
  WHERE senders > 1 OR own.value IS NULL
)
SELECT province_id, district_id, lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rest) > 1 THEN corr(value, rest) END AS correlation
FROM paired
GROUP BY province_id, district_id, lag_days
HAVING count(*) >= 28
