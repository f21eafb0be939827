-- uses: monthly_district_fact
SELECT total, count(*) AS fact_rows FROM monthly_district_fact GROUP BY total
