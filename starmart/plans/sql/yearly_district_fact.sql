-- uses: long_counts
SELECT row_number() OVER (ORDER BY district_id, case_id, year) AS id,
       district_id, case_id, year, sum(amount)::BIGINT AS total
FROM long_counts
WHERE district_id IS NOT NULL
GROUP BY district_id, case_id, year
