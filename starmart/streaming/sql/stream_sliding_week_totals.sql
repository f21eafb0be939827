-- uses: dated_counts
SELECT kode_prov AS province_id, date - back AS first_day, date - back + 6 AS last_day, count(*) AS row_count,
       coalesce(sum(list_sum(counts)), 0)::BIGINT AS total
FROM (SELECT *, unnest(range(7))::INT AS back FROM dated_counts)
WHERE kode_prov IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
