-- uses: long_counts
WITH totals AS (
  SELECT province_id, year, case_id, district_id, sum(amount)::BIGINT AS total
  FROM long_counts WHERE province_id IS NOT NULL AND district_id IS NOT NULL GROUP BY ALL HAVING total > 0
)
SELECT province_id, year, case_id, (row_number() OVER (rivals ORDER BY total DESC, district_id))::INT AS position,
       district_id, total, total / sum(total) OVER rivals AS share
FROM totals
WINDOW rivals AS (PARTITION BY province_id, year, case_id)
QUALIFY position <= 3
