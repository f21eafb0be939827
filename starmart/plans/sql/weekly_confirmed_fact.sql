-- uses: dated_counts
WITH confirmed AS (
  SELECT kode_kab AS district_id, date - (isodow(date) - 1)::INT AS week_start, unnest([1, 2]) AS case_id,
         unnest(['confirmation_a', 'confirmation_b']) AS status_detail,
         unnest([confirmation_a, confirmation_b]) AS amount
  FROM dated_counts
  WHERE kode_kab IS NOT NULL AND date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY district_id, case_id, week_start) AS id,
       district_id, case_id, status_detail, week_start, coalesce(sum(amount), 0)::BIGINT AS total
FROM confirmed
GROUP BY district_id, case_id, status_detail, week_start
