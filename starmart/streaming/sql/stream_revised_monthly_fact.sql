-- uses: latest_updates
SELECT kode_kab AS district_id, case_id, tanggal[:7] AS month, coalesce(sum(counts[case_id]), 0)::BIGINT AS total,
       count(*) AS days_reported
FROM (SELECT *, unnest(range(1, 10))::INT AS case_id FROM latest_updates)
GROUP BY ALL
