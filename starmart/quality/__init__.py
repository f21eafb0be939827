"""Data quality checks for incoming batches and the loaded warehouse."""
