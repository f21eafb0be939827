WITH cells AS (
  UNPIVOT (SELECT COLUMNS(*)::TEXT FROM staged_counts) ON COLUMNS(*) INTO NAME column_name VALUE cell
), measured AS (
  SELECT column_name, cell, CASE WHEN column_type = 'VARCHAR' THEN length(cell) ELSE cell::BIGINT END AS measure
  FROM (DESCRIBE staged_counts) LEFT JOIN cells USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM staged_counts) AS row_count,
       (SELECT count(*) FROM staged_counts) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
FROM measured
GROUP BY column_name
