-- uses: service_objects, dated_service_records, case_dimension
WITH records AS (
  SELECT record, kode_prov, kode_kab, CASE WHEN date IS NOT NULL THEN tanggal END AS day
  FROM service_objects JOIN dated_service_records USING (response_id, record_no)
  WHERE is_current
), cases AS (
  SELECT list(status_detail ORDER BY case_id NULLS LAST, status_detail) AS names
  FROM (SELECT DISTINCT unnest(json_keys(record)) AS status_detail FROM records) LEFT JOIN case_dimension USING (status_detail)
  WHERE contains(status_detail, '_') AND regexp_matches(lower(status_detail), 'suspect|closecontact|probable')
), amounts AS (
  SELECT kode_prov, kode_kab, day, generate_subscripts(names, 1)::INT AS case_id, unnest(names) AS status_detail,
         try_cast(regexp_extract(unnest([sent[list_position(keys, name)] FOR name IN names]), '^-?[0-9]+$') AS BIGINT) AS amount
  FROM (SELECT *, json_keys(record) AS keys, record ->> '$.*' AS sent, (FROM cases) AS names FROM records)
), placed AS (
  SELECT case_id, status_detail, amount,
         unnest(['daily_province', 'monthly_province', 'yearly_province',
                 'monthly_district', 'yearly_district']) AS fact,
         unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS geo_id,
         unnest([day, day[:7], day[:4], day[:7], day[:4]]) AS period
  FROM amounts
)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY geo_id, case_id, period) AS id, geo_id, case_id,
       split_part(status_detail, '_', 1) AS status_name, status_detail, period, coalesce(sum(amount), 0)::BIGINT AS total
FROM placed WHERE geo_id IS NOT NULL AND period IS NOT NULL
GROUP BY fact, geo_id, case_id, status_detail, period
