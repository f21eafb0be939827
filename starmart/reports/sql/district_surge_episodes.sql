-- uses: long_counts
WITH days AS (
  SELECT district_id, date, sum(amount) AS value
  FROM long_counts WHERE case_id = 7 AND district_id IS NOT NULL GROUP BY ALL
), surging AS (
  SELECT * FROM days
  WINDOW baseline AS (
    PARTITION BY district_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  )
  QUALIFY value >= 10 AND count(*) OVER baseline >= 7 AND value * count(*) OVER baseline > 2 * sum(value) OVER baseline
)
SELECT district_id, min(date) AS start_date, max(date) AS end_date, sum(value)::BIGINT AS total,
       max(value)::BIGINT AS peak, first(date ORDER BY value DESC, date) AS peak_date
FROM (SELECT *, date - (row_number() OVER (PARTITION BY district_id ORDER BY date))::INT AS run FROM surging)
GROUP BY district_id, run
