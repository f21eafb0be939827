-- uses: dated_counts
WITH parts AS (
  SELECT *,
         regexp_extract(
           regexp_replace(trim(tanggal, E' \t\r\n'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', '\3-\2-\1'),
           '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?$',
           ['y', 'm', 'd']
         ) AS part
  FROM dated_counts
  WHERE date IS NULL
), repaired AS (
  SELECT *, try_cast(concat_ws('-', part.y, part.m, part.d) AS DATE) AS meant FROM parts WHERE part.y <> '0000'
)
SELECT * EXCLUDE (date, counts, part, meant) REPLACE (meant::TEXT AS tanggal)
FROM repaired
WHERE meant IS NOT NULL
