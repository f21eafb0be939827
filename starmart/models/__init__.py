"""Statistical models of the feed: entity resolution, coverage, growth, forecasting and anomaly detection."""
