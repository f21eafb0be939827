-- uses: api_response_audit, stream_api_ingest
SELECT * EXCLUDE (response_id, record_no, fetched_at)
FROM stream_api_ingest
WHERE response_id IN (SELECT response_id FROM api_response_audit WHERE is_current)
