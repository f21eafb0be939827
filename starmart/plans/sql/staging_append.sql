SELECT * FROM staged_counts
UNION ALL
SELECT * EXCLUDE (update_id, received_at) FROM feed_updates
