-- uses: monthly_province_fact, case_dimension
WITH statuses AS (
  SELECT province_id, month, status_name,
         (sum(total) FILTER (status_detail LIKE '%meninggal'))::BIGINT AS deaths, sum(total)::BIGINT AS cases
  FROM monthly_province_fact JOIN case_dimension USING (case_id)
  GROUP BY ALL
)
SELECT *, CASE WHEN cases > 0 THEN deaths / cases END AS share,
       CASE WHEN sum(cases) OVER everywhere > 0
            THEN sum(deaths) OVER everywhere / sum(cases) OVER everywhere END AS overall_share
FROM statuses
WINDOW everywhere AS (PARTITION BY month, status_name)
