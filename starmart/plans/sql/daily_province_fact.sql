-- uses: long_counts
SELECT row_number() OVER (ORDER BY province_id, case_id, date) AS id,
       province_id, case_id, date, sum(amount)::BIGINT AS total
FROM long_counts
WHERE province_id IS NOT NULL
GROUP BY province_id, case_id, date
