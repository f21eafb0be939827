-- uses: service_objects, dated_service_records
WITH records AS (
  SELECT record, kode_prov AS province_id, CASE WHEN date IS NOT NULL THEN tanggal[:4] END AS year
  FROM service_objects JOIN dated_service_records USING (response_id, record_no)
  WHERE is_current
), sent AS (
  SELECT province_id, year, unnest(json_keys(record)) AS status_detail,
         try_cast(regexp_extract(unnest(record ->> '$.*'), '^-?[0-9]+$') AS BIGINT) AS amount
  FROM records
), reported AS (
  SELECT DISTINCT province_id, year, (
    SELECT list(DISTINCT status_detail ORDER BY status_detail) FROM sent
    WHERE contains(status_detail, '_') AND regexp_matches(lower(status_detail), 'suspect|closecontact|probable')
  ) AS cases
  FROM records
  WHERE province_id IS NOT NULL AND year IS NOT NULL
)
SELECT province_id, case_id, status_detail, year, coalesce(sum(amount), 0)::BIGINT AS total
FROM (SELECT *, generate_subscripts(cases, 1)::INT AS case_id, unnest(cases) AS status_detail FROM reported)
LEFT JOIN sent USING (province_id, year, status_detail)
GROUP BY province_id, case_id, status_detail, year
