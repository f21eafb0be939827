-- uses: merged_counts
SELECT * EXCLUDE (date, counts, received_at) FROM merged_counts
