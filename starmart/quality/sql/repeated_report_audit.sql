-- uses: dated_counts
WITH every_row AS (
  SELECT kode_kab, date, count(*) AS row_count, coalesce(sum(list_sum(counts)), 0) AS amount
  FROM dated_counts GROUP BY ALL
), distinct_rows AS (
  SELECT kode_kab, date, count(*) AS versions, coalesce(sum(list_sum(counts)), 0) AS amount
  FROM (SELECT DISTINCT * FROM dated_counts) GROUP BY ALL
)
SELECT kode_kab AS district_id, date, row_count, versions,
       (every_row.amount - distinct_rows.amount)::BIGINT AS overcount
FROM every_row JOIN distinct_rows USING (kode_kab, date)
WHERE row_count > 1
