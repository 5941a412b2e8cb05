"""Exchange rate time series, revision history and impact on received amounts."""
