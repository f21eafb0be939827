-- uses: long_counts
WITH running AS (
  SELECT district_id, case_id, date, sum(amount)::BIGINT AS reported,
         sum(sum(amount)) OVER (PARTITION BY district_id, case_id ORDER BY date) AS so_far
  FROM long_counts WHERE district_id IS NOT NULL GROUP BY district_id, case_id, date
), floored AS (
  SELECT *, greatest(0, min(so_far) OVER (PARTITION BY district_id, case_id ORDER BY date DESC)) AS level FROM running
)
SELECT district_id, case_id, date, reported,
       (level - lag(level, 1, 0) OVER (PARTITION BY district_id, case_id ORDER BY date))::BIGINT AS cleaned
FROM floored
QUALIFY cleaned <> reported
