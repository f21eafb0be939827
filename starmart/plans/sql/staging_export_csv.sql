SELECT * FROM staged_counts
