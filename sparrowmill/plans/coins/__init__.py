"""Daily coin prices: API response ingestion, time series analysis and forecasting."""
