-- uses: daily_province_fact
SELECT * EXCLUDE (id) FROM daily_province_fact
