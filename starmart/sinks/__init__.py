"""Output sinks: tables in shared storage, CSV exports and relational databases."""
