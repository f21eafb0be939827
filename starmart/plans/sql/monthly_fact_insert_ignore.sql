-- uses: monthly_fact_upsert
SELECT * EXCLUDE (action) FROM monthly_fact_upsert WHERE action = 'inserted'
UNION ALL
SELECT * FROM stored_monthly
