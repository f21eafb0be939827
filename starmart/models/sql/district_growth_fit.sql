-- uses: long_counts
WITH points AS (
  SELECT district_id, month, day(date) - 1 AS x, ln(1 + greatest(sum(amount), 0)) AS y
  FROM long_counts WHERE case_id = 7 AND district_id IS NOT NULL GROUP BY district_id, month, date
)
SELECT district_id, month, count(*)::INT AS days, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS growth_rate
FROM points
GROUP BY district_id, month
HAVING count(*) >= 7
