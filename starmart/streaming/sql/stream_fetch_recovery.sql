WITH successes AS (
  SELECT url, fetched_at, min(response_id) AS response_id FROM api_responses WHERE status_code = 200 GROUP BY ALL
)
SELECT failure.response_id, failure.url, failure.fetched_at AS failed_at, failure.status_code,
       CASE WHEN success.fetched_at <= failed_at + INTERVAL 600 SECONDS THEN success.response_id END AS recovery_id,
       CASE WHEN recovery_id IS NOT NULL THEN success.fetched_at END AS recovered_at
FROM (FROM api_responses WHERE status_code IS DISTINCT FROM 200) AS failure
ASOF LEFT JOIN successes AS success ON failure.url = success.url AND failure.fetched_at <= success.fetched_at
