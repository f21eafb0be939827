-- uses: daily_province_fact
WITH calendar AS (
  SELECT province_id, case_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM daily_province_fact GROUP BY province_id, case_id
), filled AS (
  SELECT province_id, case_id, date, total IS NOT NULL AS reported, coalesce(total, 0) AS total
  FROM calendar LEFT JOIN daily_province_fact USING (province_id, case_id, date)
)
SELECT *, (sum(total) OVER series)::BIGINT AS running_total,
       CASE WHEN row_number() OVER series > 6 THEN avg(total) OVER (series ROWS 6 PRECEDING) END AS mean_7d
FROM filled
WINDOW series AS (PARTITION BY province_id, case_id ORDER BY date)
