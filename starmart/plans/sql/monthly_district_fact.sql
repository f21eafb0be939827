-- uses: long_counts
SELECT row_number() OVER (ORDER BY district_id, case_id, month) AS id,
       district_id, case_id, month, sum(amount)::BIGINT AS total
FROM long_counts
WHERE district_id IS NOT NULL
GROUP BY district_id, case_id, month
