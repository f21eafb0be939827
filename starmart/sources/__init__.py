"""Feed sources: a web API, CSV files, Parquet tables and databases."""
