-- uses: dated_counts
WITH reported AS (
  SELECT DISTINCT kode_kab AS district_id, date FROM dated_counts WHERE kode_kab IS NOT NULL AND date IS NOT NULL
), calendar AS (
  SELECT district_id, max(date) AS last_report,
         unnest(generate_series(min(date), (SELECT max(date) FROM reported), INTERVAL 1 DAY))::DATE AS date
  FROM reported GROUP BY district_id
), silent AS (
  SELECT *, date - (row_number() OVER (PARTITION BY district_id ORDER BY date))::INT AS run
  FROM calendar ANTI JOIN reported USING (district_id, date)
)
SELECT district_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days,
       bool_and(date > last_report) AS still_open
FROM silent
GROUP BY district_id, run
HAVING count(*) >= 3
