-- uses: yearly_province_fact
SELECT fact.province_id AS id, count(*) OVER () + 1 AS province_id, case_id, year, total
FROM yearly_province_fact AS fact
QUALIFY row_number() OVER (PARTITION BY fact.province_id ORDER BY case_id, year) = 1
