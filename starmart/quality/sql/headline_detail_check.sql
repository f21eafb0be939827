-- uses: dated_counts
WITH differences AS (
  SELECT kode_prov AS province_id, tanggal[:7] AS month,
         unnest(['closecontact', 'probable', 'suspect']) AS status_name,
         unnest([closecontact - counts[1] - counts[2] - counts[3],
                 probable - counts[4] - counts[5] - counts[6],
                 suspect - counts[7] - counts[8] - counts[9]]) AS difference
  FROM dated_counts
  WHERE kode_prov IS NOT NULL AND date IS NOT NULL
)
SELECT province_id, month, status_name, count(*) FILTER (difference = 0) AS matching_rows,
       count(*) FILTER (difference <> 0) AS differing_rows, count(*) - count(difference) AS unknown_rows,
       coalesce(sum(difference), 0)::BIGINT AS net_difference
FROM differences
GROUP BY ALL
